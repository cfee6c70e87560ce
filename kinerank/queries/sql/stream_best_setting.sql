-- uses: best_setting
SELECT patient_id, hand, condition, score, n_candidates FROM best_setting
