-- The baseline wanted for each patient, null to skip them: by default the usual one.
-- uses: default_baselines
SELECT * FROM default_baselines
