-- The weights of the responsive attributes.
-- uses: spreads
SELECT patient_id, hand, scenario, attribute, responsiveness,
       count(*) OVER unit AS n_responsive,
       responsiveness / sum(responsiveness) OVER unit AS data_weight,
       (1 - shrinkage) * data_weight + shrinkage / n_responsive AS weight
FROM spreads WHERE responsiveness > 0
WINDOW unit AS (PARTITION BY patient_id, hand, scenario)
