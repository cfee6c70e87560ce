-- uses: weights, best_setting
SELECT patient_id, coalesce(s.n_shared, 0) AS n_shared, coalesce(s.phi, 0) AS phi,
       l.condition AS left_condition, r.condition AS right_condition,
       l.condition = r.condition AS same_best
FROM best_setting l
JOIN best_setting r USING (patient_id)
LEFT JOIN (
    SELECT patient_id, count(*) AS n_shared,
           sum(a.responsiveness * b.responsiveness)
               / sqrt(sum(a.responsiveness ^ 2) * sum(b.responsiveness ^ 2)) AS phi
    FROM weights a JOIN weights b USING (patient_id, attribute)
    WHERE a.hand = 'Left' AND b.hand = 'Right' GROUP BY patient_id) s USING (patient_id)
WHERE l.hand = 'Left' AND r.hand = 'Right'
