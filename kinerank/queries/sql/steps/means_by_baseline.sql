-- One scenario for each condition as the baseline.
-- uses: usual_means
SELECT m.* REPLACE (choice AS scenario, choice AS baseline)
FROM usual_means m
JOIN (SELECT DISTINCT patient_id, hand, condition AS choice FROM usual_means)
    USING (patient_id, hand)
