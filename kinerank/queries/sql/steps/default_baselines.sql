-- The usual baseline, for every patient in any table.
SELECT patient_id, 'Med Off - DBS Off' AS baseline
FROM (SELECT patient_id FROM patient_folders
      UNION SELECT patient_id FROM trials_raw
      UNION SELECT patient_id FROM trial_files)
