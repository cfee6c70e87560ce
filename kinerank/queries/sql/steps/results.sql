-- The three results of every ranked hand.
-- uses: weights, optimal_effect
SELECT patient_id, hand, 'responsiveness_scores' AS output_name, attribute, responsiveness AS value
FROM weights
UNION ALL SELECT patient_id, hand, 'optimal_effect', attribute, effect FROM optimal_effect
UNION ALL SELECT patient_id, hand, 'baseline_values', attribute, baseline_value FROM optimal_effect
