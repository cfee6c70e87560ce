-- uses: source_rows=read_trials, outcomes
SELECT patient_id, hand,
       if(processed_at IS NULL, o.status, 'already_processed') AS status,
       if(processed_at IS NULL, o.condition, NULL) AS condition,
       if(processed_at IS NULL, o.score, NULL) AS score
FROM outcomes o LEFT JOIN processed_patients USING (patient_id)
WHERE patient_id IN (SELECT patient_id FROM trial_files)
