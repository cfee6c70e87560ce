-- The score and rank of every candidate.
-- uses: changes, weights, condition_keys
SELECT *,
       row_number() OVER (PARTITION BY patient_id, hand, scenario
                          ORDER BY round(score, 9) DESC NULLS LAST, condition_key, condition)
                              AS rank
FROM (SELECT patient_id, hand, scenario, condition, n_responsive,
             if(count(improvement) = n_responsive, sum(weight * improvement), NULL) AS score
      FROM changes JOIN weights USING (patient_id, hand, scenario, attribute)
      GROUP BY patient_id, hand, scenario, condition, n_responsive)
JOIN condition_keys USING (condition)
