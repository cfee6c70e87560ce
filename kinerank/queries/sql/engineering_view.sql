-- uses: view_cells
SELECT patient_id, hand, condition, attribute, display_name,
       dense_rank() OVER (unit ORDER BY is_pinned, condition) AS row_pos,
       dense_rank() OVER (unit ORDER BY catalog_pos NULLS LAST, attribute) AS col_pos,
       improvement,
       coalesce(max(abs(improvement)) FILTER (abs(improvement) > 1e-6) OVER unit, 0.1)
           AS color_limit,
       is_best, is_pinned
FROM view_cells
WINDOW unit AS (PARTITION BY patient_id, hand)
