-- uses: file_labels
SELECT DISTINCT upload_id, patient_id, file_name, hand, condition,
       condition = 'Med Off - DBS Off' AS is_baseline, processed_at
FROM trials_raw JOIN processed_patients USING (patient_id) JOIN file_labels USING (file_name)
WHERE arrived_at > processed_at AND hand IS NOT NULL
