-- The status and best setting of both hands of every patient.
-- uses: baselines, available_conditions, trial_means, best_setting
SELECT patient_id, hand, baseline, condition, score, coalesce(n_scored, 0) AS n_scored,
       CASE WHEN tried IS NULL THEN 'no_valid_data'
            WHEN baseline IS NULL THEN 'skipped'
            WHEN NOT list_contains(tried, baseline) THEN 'baseline_not_found'
            WHEN measured IS NULL THEN 'no_hand_data'
            WHEN NOT list_contains(measured, baseline) THEN 'baseline_missing_for_hand'
            WHEN len(measured) = 1 THEN 'no_candidates'
            WHEN condition IS NULL THEN 'no_responsive_attributes'
            ELSE 'ok' END AS status
FROM (SELECT *, unnest(['Left', 'Right']) AS hand FROM baselines)
LEFT JOIN (SELECT patient_id, list(condition) AS tried FROM available_conditions GROUP BY ALL)
    USING (patient_id)
LEFT JOIN (SELECT patient_id, hand, list(DISTINCT condition) AS measured
           FROM trial_means GROUP BY ALL) USING (patient_id, hand)
LEFT JOIN best_setting USING (patient_id, hand)
