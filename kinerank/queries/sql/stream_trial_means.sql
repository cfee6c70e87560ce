-- uses: source_rows=distinct_rows, trial_means
SELECT * FROM trial_means
