-- The usual scenario, and one with each attribute blanked.
-- uses: usual_means
SELECT * FROM usual_means
UNION ALL
SELECT m.* REPLACE (omitted AS scenario, if(attribute = omitted, NULL, mean_value) AS mean_value)
FROM usual_means m
JOIN (SELECT DISTINCT patient_id, hand, attribute AS omitted FROM usual_means)
    USING (patient_id, hand)
