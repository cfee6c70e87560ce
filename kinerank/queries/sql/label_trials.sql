-- uses: file_labels
SELECT DISTINCT patient_id, file_name, med_state, dbs_state, program, condition, hand, condition_key
FROM trials_raw JOIN file_labels USING (file_name)
