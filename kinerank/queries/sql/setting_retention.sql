-- uses: decision_audit, therapy_periods
WITH lengths AS (
    SELECT verdict,
           (epoch_us(coalesce(valid_to, (SELECT max(programmed_at) FROM programmed_settings)))
               - epoch_us(valid_from)) // 86400000000 AS n_days,
           valid_to IS NOT NULL AS has_changed
    FROM therapy_periods JOIN decision_audit USING (decision_id, hand)
), counts AS (
    SELECT verdict, n_days,
           (sum(count(*)) OVER (PARTITION BY verdict ORDER BY n_days DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (has_changed) AS n_changed,
           count(*) FILTER (NOT has_changed) AS n_censored
    FROM lengths GROUP BY verdict, n_days
)
SELECT *,
       product(1 - n_changed / n_at_risk) OVER so_far AS retention,
       if(n_changed = n_at_risk, NULL, retention * sqrt(
           sum(n_changed / n_at_risk / nullif(n_at_risk - n_changed, 0)) OVER so_far)) AS std_error
FROM counts
WINDOW so_far AS (PARTITION BY verdict ORDER BY n_days)
