-- Each hand's periods of one programmed setting, with the decision that started each.
-- uses: decided_hands
WITH entries AS (
    SELECT patient_id, hand, programmed_at AS valid_from, arg_max(setting, decision_id) AS setting,
           max(decision_id) AS decision_id
    FROM decided_hands WHERE setting <> '' GROUP BY patient_id, hand, programmed_at
), starts AS (
    SELECT * FROM entries
    QUALIFY setting IS DISTINCT FROM
        lag(setting) OVER (PARTITION BY patient_id, hand ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY patient_id, hand ORDER BY valid_from) AS valid_to
FROM starts
