-- uses: trial_means, improvements, dynamic_weights, optimal_effect
WITH cells AS (
    SELECT 'summary' AS matrix, patient_id, hand, condition, attribute, mean_value AS value
    FROM trial_means
    UNION ALL SELECT 'improvement', patient_id, hand, condition, attribute, improvement
    FROM improvements
    UNION ALL SELECT 'responsiveness', patient_id, hand, 'ALL', attribute, responsiveness
    FROM dynamic_weights
    UNION ALL SELECT 'optimal_effect', patient_id, hand, 'ALL', attribute, effect
    FROM optimal_effect
), places AS (
    SELECT matrix, attribute,
           row_number() OVER (PARTITION BY matrix ORDER BY min(catalog_pos) NULLS LAST, attribute)
               AS col_pos
    FROM cells LEFT JOIN attribute_catalog ON attribute_name = attribute
    GROUP BY matrix, attribute
)
SELECT matrix, patient_id, hand, condition, attribute, col_pos, value
FROM cells JOIN places USING (matrix, attribute) WHERE value IS NOT NULL
