-- uses: ranking, changes, weights
WITH scored AS (
    SELECT patient_id, hand, condition, score, rank,
           list(improvement ORDER BY attribute) AS gains, sqrt(sum(improvement ^ 2)) AS norm
    FROM ranking
    JOIN changes USING (patient_id, hand, condition)
    JOIN weights USING (patient_id, hand, attribute)
    WHERE score IS NOT NULL GROUP BY ALL
)
SELECT patient_id, hand, m.score AS medication_score, s.condition AS stimulation_condition,
       s.score AS stimulation_score, combined_score,
       coalesce(list_dot_product(m.gains, s.gains) / nullif(m.norm * s.norm, 0), 0) AS phi
FROM scored m
JOIN scored s USING (patient_id, hand)
LEFT JOIN (SELECT patient_id, hand, max(score) AS combined_score
           FROM scored WHERE prefix(condition, 'Med On - DBS On') GROUP BY ALL)
               USING (patient_id, hand)
WHERE m.condition = 'Med On - DBS Off' AND prefix(s.condition, 'Med Off - DBS On')
QUALIFY row_number() OVER (PARTITION BY patient_id, hand ORDER BY s.rank) = 1
