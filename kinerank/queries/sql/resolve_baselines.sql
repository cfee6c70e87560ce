-- uses: chosen_baselines, available_conditions
SELECT patient_id, baseline, is_override
FROM chosen_baselines JOIN available_conditions USING (patient_id) WHERE condition = baseline
