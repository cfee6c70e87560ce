-- The lines of each trial's newest version among uploads, return visits and accepted files.
-- uses: all_visits, validate_trials, read_trials
WITH winners AS (
    SELECT * FROM (
        SELECT patient_id, file_name, false AS is_file, upload_id AS id, is_return,
               max(arrived_at) AS landed
        FROM all_visits GROUP BY ALL
        UNION ALL
        SELECT f.patient_id, f.file_name, true, file_id, false, arrived_at
        FROM trial_files f JOIN validate_trials USING (file_id) WHERE verdict = 'accepted')
    QUALIFY row_number() OVER (PARTITION BY patient_id, file_name
                               ORDER BY landed DESC, is_file DESC, id DESC, is_return DESC) = 1
)
SELECT DISTINCT patient_id, file_name, line_no, attribute_raw, value_raw
FROM (SELECT *, false AS is_file, upload_id AS id FROM all_visits
      UNION ALL BY NAME
      SELECT *, true AS is_file, file_id AS id, false AS is_return FROM read_trials)
JOIN winners USING (patient_id, file_name, is_file, id, is_return)
