-- uses: baselines=chosen_baselines, outcomes
SELECT patient_id, hand, status, n_scored FROM outcomes
WHERE patient_id IN (SELECT patient_id FROM patient_folders UNION SELECT patient_id FROM trials_raw)
