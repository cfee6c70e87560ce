-- uses: source_rows=read_trials, measurements, validate_trials
SELECT file_id, patient_id, 'accepted' AS verdict, count(*) AS n_measurements,
       count(value) AS n_values, max(value) FILTER (isfinite(value)) AS max_value
FROM measurements GROUP BY ALL
UNION ALL
SELECT file_id, patient_id, verdict, 0, 0, NULL
FROM validate_trials WHERE verdict NOT IN ('accepted', 'ignored')
