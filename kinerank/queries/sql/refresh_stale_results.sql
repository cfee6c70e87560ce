-- uses: means=means_before_and_after, ranking
SELECT patient_id, hand,
       CASE WHEN patient_id NOT IN (
                SELECT patient_id FROM trials_raw LEFT JOIN processed_patients USING (patient_id)
                WHERE processed_at IS NULL OR arrived_at > processed_at) THEN 'kept'
            WHEN earlier.condition IS NULL THEN 'inserted'
            WHEN later.condition IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       earlier.condition AS old_condition, earlier.score AS old_score,
       later.condition AS new_condition, later.score AS new_score
FROM (SELECT * FROM ranking WHERE rank = 1 AND scenario = 'before') earlier
FULL JOIN (SELECT * FROM ranking WHERE rank = 1 AND scenario = '') later USING (patient_id, hand)
