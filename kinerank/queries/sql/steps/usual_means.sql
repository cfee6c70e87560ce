-- The trial means as the only scenario.
-- uses: trial_means, baselines
SELECT *, '' AS scenario, 0.1::DOUBLE AS shrinkage
FROM trial_means JOIN baselines USING (patient_id)
