-- uses: changes
WITH known AS (SELECT * FROM changes WHERE catalog_pos IS NOT NULL AND isfinite(improvement))
SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, count(*) AS n_pairs,
       if(stddev_samp(a.improvement) > 1e-9 AND stddev_samp(b.improvement) > 1e-9,
          corr(a.improvement, b.improvement), NULL) AS correlation
FROM known a JOIN known b USING (patient_id, hand, condition)
WHERE a.attribute < b.attribute GROUP BY ALL
