-- One scenario for each decision, from the rows that had arrived by then.
-- uses: measurements, decided_hands
SELECT patient_id, hand, decision_id AS scenario, 'Med Off - DBS Off' AS baseline,
       0.1::DOUBLE AS shrinkage, condition, attribute,
       nullif(avg(value), 'nan'::DOUBLE) AS mean_value
FROM measurements JOIN decided_hands USING (patient_id, hand)
WHERE arrived_at <= programmed_at
GROUP BY patient_id, hand, decision_id, condition, attribute
QUALIFY count(mean_value) OVER (PARTITION BY patient_id, hand, decision_id, condition) > 0
