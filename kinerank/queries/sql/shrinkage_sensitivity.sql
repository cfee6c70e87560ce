-- uses: means=means_by_shrinkage, ranking
SELECT patient_id, hand, r.scenario::INTEGER AS shrinkage_pct,
       arg_min(r.condition, r.rank) AS condition,
       max(r.score) FILTER (r.rank = 1) AS score,
       bool_or(r.rank = 1 AND usual.rank = 1) AS same_best,
       1 - 6 * sum((r.rank - usual.rank) ^ 2) / (count(*) ^ 3 - count(*)) AS rank_correlation
FROM ranking r JOIN ranking usual USING (patient_id, hand, condition)
WHERE usual.scenario = '10' GROUP BY ALL
