-- uses: changes
SELECT patient_id, hand, condition, attribute, raw_change, improvement FROM changes
