-- uses: csv_cells, csv_headers, csv_lines
SELECT file_id, patient_id, file_name,
       CASE WHEN NOT suffix(file_name, '.csv') OR prefix(file_name, '.') OR contains(file_name, '/')
                THEN 'ignored'
            WHEN width IS NULL THEN 'unreadable'
            WHEN attribute_column IS NULL OR value_column IS NULL THEN 'missing_columns'
            WHEN unclosed OR widest > width THEN 'malformed'
            WHEN n_named = 0 THEN 'bad_attributes'
            ELSE 'accepted' END AS verdict,
       if(verdict = 'accepted', coalesce(n_lines, 0), 0) AS n_rows
FROM trial_files
LEFT JOIN csv_headers USING (file_id)
LEFT JOIN (SELECT file_id, bool_or(unclosed) AS unclosed, max(column_no) AS widest
           FROM csv_cells GROUP BY file_id) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS n_lines,
           count(*) FILTER (NOT regexp_full_match(
               attribute_raw,
               '[[:space:]]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))[[:space:]]*'
           )) AS n_named
    FROM csv_lines GROUP BY file_id) USING (file_id)
