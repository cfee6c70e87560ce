-- uses: baselines=chosen_baselines, resolve_baselines, grid, changes, weights, ranking
SELECT patient_id, hand, condition, attribute, condition = g.baseline AS is_baseline,
       g.mean_value, improvement, responsiveness, weight, score, rank
FROM grid g
JOIN resolve_baselines USING (patient_id)
LEFT JOIN changes USING (patient_id, hand, condition, attribute)
LEFT JOIN weights USING (patient_id, hand, attribute)
LEFT JOIN ranking USING (patient_id, hand, condition)
