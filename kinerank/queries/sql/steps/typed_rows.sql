-- Every row with its labels, standard attribute and number.
-- uses: source_rows, file_labels
SELECT r.*,
       l.* EXCLUDE (file_name),
       coalesce(c.attribute_name, nullif(r.attribute_raw, '')) AS attribute,
       CASE WHEN regexp_full_match(
                r.value_raw,
                '[[:space:]]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))[[:space:]]*')
            THEN regexp_replace(r.value_raw, '[[:space:]]', '', 'g')::DOUBLE END AS value
FROM source_rows r
JOIN file_labels l USING (file_name)
LEFT JOIN attribute_catalog c ON c.alias_name = lower(r.attribute_raw)
