-- The means as each patient's last run saw them, and as they are now.
-- uses: measurements, usual_means
SELECT patient_id, hand, 'before' AS scenario, 'Med Off - DBS Off' AS baseline,
       0.1::DOUBLE AS shrinkage, condition, attribute,
       nullif(avg(value), 'nan'::DOUBLE) AS mean_value
FROM measurements JOIN processed_patients USING (patient_id)
WHERE arrived_at <= processed_at
GROUP BY patient_id, hand, condition, attribute
QUALIFY count(mean_value) OVER (PARTITION BY patient_id, hand, condition) > 0
UNION ALL BY NAME
SELECT * FROM usual_means
