-- uses: validate_trials, file_labels
SELECT patient_id,
       count(*) FILTER (verdict <> 'ignored') AS n_csv,
       count(*) FILTER (verdict = 'accepted') AS n_accepted,
       count(*) FILTER (verdict = 'accepted' AND hand IS NULL) AS n_no_hand,
       coalesce(any_value(listed), '') AS conditions
FROM (SELECT patient_id FROM patient_folders UNION SELECT patient_id FROM trial_files)
LEFT JOIN validate_trials USING (patient_id)
LEFT JOIN file_labels USING (file_name)
LEFT JOIN (
    SELECT patient_id, string_agg(condition, ', ' ORDER BY condition_key, condition) AS listed
    FROM (SELECT DISTINCT patient_id, condition, condition_key
          FROM validate_trials JOIN file_labels USING (file_name) WHERE verdict = 'accepted')
    GROUP BY patient_id) USING (patient_id)
GROUP BY patient_id
