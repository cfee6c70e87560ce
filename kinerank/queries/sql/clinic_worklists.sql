-- uses: source_rows=newest_deliveries, baselines=chosen_baselines, ranking, therapy_periods
WITH hands AS (
    SELECT coalesce(site_code, 'unknown') AS site_code, patient_id, hand, baseline, setting,
           best.condition AS recommended, best.score AS recommended_score,
           best.score - if(setting = baseline, 0, own.score) AS gain
    FROM ranking best
    JOIN baselines USING (patient_id)
    LEFT JOIN patient_folders USING (patient_id)
    LEFT JOIN (SELECT * FROM therapy_periods WHERE valid_to IS NULL) USING (patient_id, hand)
    LEFT JOIN (SELECT patient_id, hand, condition AS setting, score FROM ranking) own
        USING (patient_id, hand, setting)
    WHERE best.rank = 1 AND best.score IS NOT NULL
), judged AS (
    SELECT *,
           CASE WHEN setting IS NULL THEN 'program'
                WHEN gain IS NULL THEN 'measure'
                WHEN gain > 1e-9 THEN 'review'
                ELSE 'keep' END AS action
    FROM hands
)
SELECT *,
       if(action = 'review',
          row_number() OVER (PARTITION BY site_code, action
                             ORDER BY round(gain, 9) DESC, patient_id, hand),
          NULL) AS priority
FROM judged
