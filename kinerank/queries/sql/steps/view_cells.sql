-- Every improvement with what both views need to place it.
-- uses: changes, weights, ranking
SELECT c.*, responsiveness, rank,
       rank IS NOT DISTINCT FROM 1 AS is_best,
       condition IS NOT DISTINCT FROM
           min(condition) FILTER (contains(condition, 'DBS Off'))
           OVER (PARTITION BY patient_id, hand)
           AS is_pinned
FROM changes c
LEFT JOIN weights USING (patient_id, hand, attribute)
LEFT JOIN ranking USING (patient_id, hand, condition)
