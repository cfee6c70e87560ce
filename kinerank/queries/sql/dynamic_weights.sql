-- uses: weights
SELECT patient_id, hand, attribute, responsiveness, data_weight, weight FROM weights
