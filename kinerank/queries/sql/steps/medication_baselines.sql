-- Medication alone as everyone's baseline.
-- uses: default_baselines
SELECT patient_id, 'Med On - DBS Off' AS baseline FROM default_baselines
