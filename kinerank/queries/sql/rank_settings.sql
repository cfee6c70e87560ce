-- uses: ranking
SELECT patient_id, hand, condition, score, rank FROM ranking
