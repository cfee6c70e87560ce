-- The usual scenario, and one with every mean divided by its attribute's mean size in the hand.
-- uses: usual_means
SELECT * FROM usual_means
UNION ALL
SELECT * REPLACE (
    'relative' AS scenario,
    nullif(mean_value / nullif(avg(abs(mean_value)) OVER series, 0), 'nan'::DOUBLE) AS mean_value)
FROM usual_means
WINDOW series AS (PARTITION BY patient_id, hand, attribute)
