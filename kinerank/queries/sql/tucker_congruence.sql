SELECT pair_id,
       CASE WHEN x IS NULL OR y IS NULL THEN 'missing'
            WHEN len(x) <> len(y) THEN 'length_mismatch'
            WHEN n_sound < len(x) THEN 'not_finite'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN coalesce(xy / nullif(lengths, 0), 0) END AS phi
FROM vector_pairs
LEFT JOIN (
    SELECT pair_id, count(*) FILTER (isfinite(a) AND isfinite(b)) AS n_sound,
           sum(a * b) AS xy, sqrt(sum(a * a)) * sqrt(sum(b * b)) AS lengths
    FROM (SELECT pair_id, unnest(x) AS a, unnest(y) AS b FROM vector_pairs) GROUP BY pair_id
) USING (pair_id)
