-- uses: means=means_without_attribute, weights, ranking
SELECT patient_id, hand, attribute, r.condition, r.score, r.condition <> usual.condition AS changed
FROM (SELECT *, scenario AS attribute FROM ranking WHERE rank = 1) r
JOIN (SELECT * FROM weights WHERE scenario = '') USING (patient_id, hand, attribute)
JOIN (SELECT * FROM ranking WHERE scenario = '' AND rank = 1) usual USING (patient_id, hand)
