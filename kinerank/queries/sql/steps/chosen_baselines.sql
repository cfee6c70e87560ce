-- The baseline by each patient's latest override.
-- uses: default_baselines
SELECT patient_id,
       CASE WHEN skip_patient IS NOT TRUE THEN coalesce(o.baseline, d.baseline) END AS baseline,
       o.baseline IS NOT NULL AS is_override
FROM default_baselines d LEFT JOIN baseline_overrides o USING (patient_id)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY entered_at DESC, override_id DESC) = 1
