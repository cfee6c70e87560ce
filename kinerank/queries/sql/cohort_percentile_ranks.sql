-- uses: patient_values
SELECT metric_name, hand, attribute_name, patient_id, value,
       50 * (rank() OVER by_value - 1 + count(*) OVER by_value) / count(*) OVER cohort AS percentile
FROM patient_values WHERE value IS NOT NULL
WINDOW cohort AS (PARTITION BY metric_name, hand, attribute_name),
       by_value AS (PARTITION BY metric_name, hand, attribute_name ORDER BY round(value, 9))
