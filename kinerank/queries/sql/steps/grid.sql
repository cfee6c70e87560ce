-- Every condition with every attribute of its unit.
-- uses: means
SELECT patient_id, hand, scenario, c.baseline, c.shrinkage, condition, attribute, mean_value
FROM (SELECT DISTINCT patient_id, hand, scenario, baseline, shrinkage, condition FROM means) c
JOIN (SELECT DISTINCT patient_id, hand, scenario, attribute FROM means)
    USING (patient_id, hand, scenario)
LEFT JOIN means USING (patient_id, hand, scenario, condition, attribute)
