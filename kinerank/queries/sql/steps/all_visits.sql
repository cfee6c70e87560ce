-- The rows of first and of return visits.
SELECT *, false AS is_return FROM trials_raw UNION ALL SELECT *, true FROM followup_trials
