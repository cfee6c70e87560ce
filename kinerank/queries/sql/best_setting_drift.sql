-- uses: source_rows=all_visits, means=means_by_session, ranking
WITH best AS (
    SELECT *, lag(scenario) OVER visits AS previous_start,
           lag(condition) OVER visits AS previous_condition
    FROM ranking WHERE rank = 1
    WINDOW visits AS (PARTITION BY patient_id, hand ORDER BY scenario)
)
SELECT b.patient_id, b.hand, b.scenario AS session_start, b.condition, b.score, previous_start,
       previous_condition, r.rank AS retest_rank, b.score - r.score AS gain,
       CASE WHEN previous_start IS NULL THEN 'first'
            WHEN retest_rank IS NULL THEN 'not_retested'
            WHEN gain IS NULL THEN 'unscored'
            WHEN retest_rank = 1 THEN 'same'
            ELSE 'changed' END AS drift
FROM best b
LEFT JOIN ranking r ON r.patient_id = b.patient_id AND r.hand = b.hand
                   AND r.scenario = b.scenario AND r.condition = previous_condition
