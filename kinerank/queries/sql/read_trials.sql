-- uses: validate_trials, csv_lines
SELECT file_id, line_no, patient_id, file_name, attribute_raw, value_raw
FROM csv_lines JOIN validate_trials USING (file_id) WHERE verdict = 'accepted'
