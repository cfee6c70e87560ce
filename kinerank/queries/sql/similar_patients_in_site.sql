-- uses: response_profiles, best_setting
WITH vectors AS (
    SELECT patient_id, hand, site_code, condition,
           list(z_score ORDER BY attribute) AS z, sqrt(sum(z_score ^ 2)) AS norm
    FROM response_profiles
    JOIN patient_folders USING (patient_id)
    JOIN best_setting USING (patient_id, hand)
    GROUP BY ALL
), pairs AS (
    SELECT a.patient_id, hand, b.patient_id AS neighbor_id, b.condition AS neighbor_condition,
           coalesce(list_dot_product(a.z, b.z) / nullif(a.norm * b.norm, 0), 0) AS phi
    FROM vectors a JOIN vectors b USING (site_code, hand) WHERE a.patient_id <> b.patient_id
)
SELECT patient_id, hand,
       row_number() OVER (PARTITION BY patient_id, hand ORDER BY round(phi, 9) DESC, neighbor_id)
           AS rank,
       neighbor_id, phi, neighbor_condition
FROM pairs QUALIFY rank <= 5
