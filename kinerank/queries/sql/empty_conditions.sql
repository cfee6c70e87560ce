-- uses: measurements, trial_means
SELECT *, condition = 'Med Off - DBS Off' AS is_baseline
FROM (SELECT patient_id, hand, condition FROM measurements
      EXCEPT SELECT patient_id, hand, condition FROM trial_means)
