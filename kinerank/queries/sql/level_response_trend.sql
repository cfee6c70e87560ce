-- uses: ranking
SELECT patient_id, hand, med_state, count(*) AS n_levels,
       regr_slope(height, step) AS slope, regr_intercept(height, step) AS intercept,
       first(step ORDER BY round(height, 9) DESC, step) AS peak_level,
       first(height ORDER BY round(height, 9) DESC, step) AS peak_score
FROM (SELECT patient_id, hand, med_state, condition_key AS step, avg(score) AS height
      FROM ranking WHERE score IS NOT NULL AND dbs_state = 'DBS On' AND program ILIKE 'level%'
      GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 3
