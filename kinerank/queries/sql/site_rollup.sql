-- uses: best_setting
SELECT ['site_hand', 'site', 'hand', 'total'][grouping(clinic, side) + 1] AS grain,
       coalesce(clinic, 'ALL') AS site_code, coalesce(side, 'ALL') AS hand,
       count(DISTINCT patient_id) AS n_patients, count(*) AS n_units, count(score) AS n_scored,
       count(*) FILTER (score > 1e-9) AS n_improved,
       avg(score) AS mean_score, median(score) AS median_score
FROM (SELECT patient_id, hand AS side, coalesce(site_code, 'unknown') AS clinic, score
      FROM best_setting LEFT JOIN patient_folders USING (patient_id))
GROUP BY CUBE (clinic, side) HAVING count(*) > 0
