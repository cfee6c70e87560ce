-- uses: means=means_by_baseline, ranking
SELECT patient_id, hand, scenario AS baseline, condition, score, n_responsive
FROM ranking WHERE rank = 1
