-- uses: source_rows=read_trials, baselines=medication_baselines, results
SELECT * FROM results
