-- uses: typed_rows
SELECT attribute,
       CASE WHEN regexp_full_match(coalesce(value_raw, ''), '[[:space:]]*') THEN 'empty'
            WHEN regexp_full_match(value_raw, '[[:space:]]*[+-]?\d+,\d+[[:space:]]*')
                THEN 'decimal_comma'
            WHEN regexp_matches(value_raw, '^[[:space:]]*[+-]?\.?\d') THEN 'trailing_text'
            ELSE 'text' END AS problem,
       count(*) AS n_rows,
       count(DISTINCT patient_id) AS n_patients,
       min(value_raw) AS example
FROM typed_rows WHERE attribute IS NOT NULL AND value IS NULL GROUP BY ALL
