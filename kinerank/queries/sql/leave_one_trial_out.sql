-- uses: means=means_without_trial, measurements, ranking
SELECT patient_id, hand, file_name, r.condition, r.score,
       r.condition IS DISTINCT FROM usual.condition AS changed
FROM (SELECT DISTINCT patient_id, hand, file_name FROM measurements)
JOIN (SELECT * FROM ranking WHERE scenario = '' AND rank = 1) usual USING (patient_id, hand)
LEFT JOIN (SELECT *, scenario AS file_name FROM ranking WHERE rank = 1) r
    USING (patient_id, hand, file_name)
