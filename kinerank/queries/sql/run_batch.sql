-- uses: source_rows=read_trials, results
SELECT * FROM results
