-- uses: ranking
SELECT patient_id, hand, a.condition, a.score,
       b.condition AS runner_up, a.score - b.score AS margin, n_candidates, n_scored
FROM ranking a
JOIN ranking b USING (patient_id, hand)
JOIN (SELECT patient_id, hand, count(*) AS n_candidates, count(score) AS n_scored
      FROM ranking GROUP BY ALL) USING (patient_id, hand)
WHERE a.rank = 1 AND b.rank = 2
