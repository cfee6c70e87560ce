SELECT patient_id,
       (SELECT count(DISTINCT file_name) FROM trials_raw r WHERE r.patient_id = p.patient_id)
           AS n_trials,
       (SELECT count(*) FROM trial_files f WHERE f.patient_id = p.patient_id) AS n_files
FROM (SELECT patient_id FROM patient_folders
      UNION SELECT patient_id FROM trials_raw
      UNION SELECT patient_id FROM trial_files
      EXCEPT SELECT patient_id FROM processed_patients) p
