-- uses: measurements
WITH arrivals AS (
    SELECT patient_id, hand, condition = 'Med Off - DBS Off' AS is_baseline, min(arrived_at)
        AS since,
           row_number() OVER (PARTITION BY patient_id, hand, is_baseline ORDER BY since) AS nth
    FROM measurements WHERE isfinite(value) GROUP BY patient_id, hand, condition
)
SELECT patient_id, hand,
       max(since) FILTER (is_baseline) AS baseline_at,
       count(*) FILTER (NOT is_baseline) AS n_candidates,
       if(baseline_at IS NOT NULL AND n_candidates >= 2, max(since) FILTER (nth <= 2), NULL)
           AS ready_at
FROM arrivals GROUP BY patient_id, hand
