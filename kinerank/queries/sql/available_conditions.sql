-- uses: measurements
SELECT patient_id, condition,
       row_number() OVER (PARTITION BY patient_id ORDER BY condition) AS menu_pos,
       condition_key,
       row_number() OVER (PARTITION BY patient_id ORDER BY condition_key, condition)
           AS condition_pos,
       condition = 'Med Off - DBS Off' AS is_default,
       count(DISTINCT file_name) FILTER (hand = 'Left') AS n_left,
       count(DISTINCT file_name) FILTER (hand = 'Right') AS n_right
FROM measurements GROUP BY patient_id, condition, condition_key
