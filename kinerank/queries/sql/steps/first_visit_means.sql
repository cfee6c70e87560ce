-- The means of the first visits alone, when the rows of all visits are read.
-- uses: measurements
SELECT patient_id, hand, '' AS scenario, 'Med Off - DBS Off' AS baseline, 0.1::DOUBLE AS shrinkage,
       condition, attribute, nullif(avg(value), 'nan'::DOUBLE) AS mean_value
FROM measurements WHERE NOT is_return
GROUP BY patient_id, hand, condition, attribute
QUALIFY count(mean_value) OVER (PARTITION BY patient_id, hand, condition) > 0
