-- uses: changes, best_setting
SELECT patient_id, hand, attribute, condition, score, baseline_value,
       mean_value AS best_value, raw_change AS effect
FROM changes JOIN best_setting USING (patient_id, hand, condition)
