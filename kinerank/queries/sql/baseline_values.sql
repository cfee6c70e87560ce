-- uses: grid, trial_means
SELECT patient_id, hand, attribute, g.mean_value AS baseline_value, coalesce(n_values, 0)
    AS n_values
FROM grid g LEFT JOIN trial_means USING (patient_id, hand, condition, attribute)
WHERE condition = baseline
