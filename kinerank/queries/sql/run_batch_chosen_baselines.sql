-- uses: source_rows=read_trials, baselines=chosen_baselines, outcomes
SELECT patient_id, hand, baseline, status, condition, score FROM outcomes
WHERE patient_id IN (SELECT patient_id FROM trial_files)
