-- uses: means=relative_means, ranking
SELECT patient_id, hand, r.condition, r.score,
       r.condition <> usual.condition AS changed
FROM (SELECT * FROM ranking WHERE rank = 1 AND scenario = '') usual
LEFT JOIN (SELECT * FROM ranking WHERE rank = 1 AND scenario = 'relative') r
    USING (patient_id, hand)
