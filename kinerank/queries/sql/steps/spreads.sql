-- The responsiveness of every attribute, 0 where it has none.
-- uses: changes
SELECT patient_id, hand, scenario, shrinkage, attribute,
       count(improvement) AS n_candidates,
       stddev_samp(improvement) FILTER (isfinite(improvement)) AS deviation,
       if(deviation > 1e-9 AND bool_and(isfinite(improvement)), deviation, 0) AS responsiveness
FROM changes GROUP BY patient_id, hand, scenario, shrinkage, attribute
