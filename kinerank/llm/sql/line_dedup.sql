WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
placed AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM placed
),
sites AS (SELECT source, count(*) AS site_pages FROM documents GROUP BY source),
judged AS (
    SELECT doc_id, place, line,
           count(DISTINCT doc_id) OVER (PARTITION BY keyed.source, trimmed) AS line_pages,
           trimmed != '' AND line_pages >= 3 AND line_pages / site_pages > 0.02e0 AS dropped
    FROM keyed JOIN sites ON keyed.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source, count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')
       END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
