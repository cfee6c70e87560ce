-- uses: changes, weights, best_setting
SELECT patient_id, hand,
       row_number() OVER (PARTITION BY patient_id, hand
                          ORDER BY round(weight * improvement, 9) DESC, attribute) AS rank,
       condition, attribute, display_name, weight * improvement AS contribution
FROM changes
JOIN best_setting USING (patient_id, hand, condition)
JOIN weights USING (patient_id, hand, attribute)
WHERE score IS NOT NULL QUALIFY rank <= 3
