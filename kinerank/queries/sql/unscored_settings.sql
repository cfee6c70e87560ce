-- uses: improvements, weights, trial_means
SELECT patient_id, hand, condition, attribute,
       if(n_values IS NULL, 'absent', 'no_value') AS reason, weight
FROM improvements
JOIN weights USING (patient_id, hand, attribute)
LEFT JOIN trial_means USING (patient_id, hand, condition, attribute)
WHERE improvement IS NULL
