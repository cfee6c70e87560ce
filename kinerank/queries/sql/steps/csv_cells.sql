-- Every field of every file, numbered by record, from 0 for the header, and by column.
WITH tokens AS (
    SELECT file_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS token_no
    FROM (SELECT file_id,
                 regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || e'\r\n',
                                    '"(?:[^"]|"")*$|(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS parts
          FROM trial_files)
), fields AS (
    SELECT file_id, token_no,
           regexp_replace(token, '(,|\r?\n)$', '') AS field,
           regexp_full_match(token, '"([^"]|"")*') AS unclosed,
           count(*) FILTER (NOT suffix(token, ',')) OVER (
               PARTITION BY file_id ORDER BY token_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), in_records AS (
    SELECT *, regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)', ['inside', 'rest']) AS quoted
    FROM fields
    QUALIFY field <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1
)
SELECT file_id, unclosed,
       dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
       row_number() OVER (PARTITION BY file_id, line ORDER BY token_no) AS column_no,
       nullif(if(prefix(field, '"'), replace(quoted.inside, '""', '"') || quoted.rest, field), '')
           AS cell
FROM in_records
