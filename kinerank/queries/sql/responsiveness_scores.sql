-- uses: spreads
SELECT patient_id, hand, attribute, n_candidates, responsiveness, responsiveness > 0
    AS is_responsive
FROM spreads
