-- uses: measurements
SELECT patient_id, hand, condition, attribute,
       nullif(avg(value), 'nan'::DOUBLE) AS mean_value,
       count(value) AS n_values
FROM measurements GROUP BY patient_id, hand, condition, attribute
QUALIFY count(mean_value) OVER (PARTITION BY patient_id, hand, condition) > 0
