-- uses: file_labels
WITH recordings AS (
    SELECT *,
           epoch_us(recorded_at)
               - lag(epoch_us(recorded_at)) OVER (PARTITION BY patient_id ORDER BY recorded_at)
                   AS pause
    FROM (SELECT DISTINCT patient_id, file_name, recorded_at FROM trials_raw)
    JOIN file_labels USING (file_name) WHERE recorded_at IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 7200e6) OVER (PARTITION BY patient_id ORDER BY recorded_at)
               AS nth
    FROM recordings
)
SELECT patient_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end,
       count(DISTINCT file_name) AS n_trials, count(DISTINCT condition) AS n_conditions,
       bool_or(condition = 'Med Off - DBS Off') AS has_baseline
FROM numbered GROUP BY patient_id, nth
