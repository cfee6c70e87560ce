-- uses: typed_rows
SELECT attribute_raw, attribute,
       c.attribute_name IS NOT NULL AS is_known,
       coalesce(c.display_name, attribute) AS display_name,
       coalesce(c.better_when, 'higher') AS better_when,
       count(*) AS n_rows,
       count(DISTINCT patient_id) AS n_patients
FROM typed_rows LEFT JOIN attribute_catalog c ON c.attribute_name = attribute
WHERE attribute IS NOT NULL GROUP BY ALL
