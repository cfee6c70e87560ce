-- The usual scenario, and one without each trial.
-- uses: usual_means, measurements
WITH trials AS (SELECT DISTINCT patient_id, hand, condition, file_name AS omitted FROM measurements)
SELECT * FROM usual_means
UNION ALL BY NAME
SELECT m.* REPLACE (omitted AS scenario)
FROM usual_means m JOIN trials t USING (patient_id, hand) WHERE m.condition <> t.condition
UNION ALL BY NAME
SELECT patient_id, hand, omitted AS scenario, 'Med Off - DBS Off' AS baseline,
       0.1::DOUBLE AS shrinkage, condition, attribute,
       nullif(avg(value), 'nan'::DOUBLE) AS mean_value
FROM measurements JOIN trials USING (patient_id, hand, condition)
WHERE file_name <> omitted
GROUP BY patient_id, hand, omitted, condition, attribute
QUALIFY count(mean_value) OVER (PARTITION BY patient_id, hand, omitted) > 0
