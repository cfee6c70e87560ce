-- uses: validate_trials, read_trials
WITH winners AS (
    SELECT * FROM (
        SELECT patient_id, file_name, 'upload' AS source, upload_id AS id, max(arrived_at) AS landed
        FROM trials_raw GROUP BY ALL
        UNION ALL
        SELECT f.patient_id, f.file_name, 'file', file_id, arrived_at
        FROM trial_files f JOIN validate_trials USING (file_id) WHERE verdict = 'accepted')
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, file_name ORDER BY landed DESC, source, id DESC) = 1
)
SELECT DISTINCT patient_id, file_name, line_no, source, attribute_raw, value_raw
FROM (SELECT *, 'upload' AS source, upload_id AS id FROM trials_raw
      UNION ALL BY NAME
      SELECT *, 'file' AS source, file_id AS id FROM read_trials)
JOIN winners USING (patient_id, file_name, source, id)
