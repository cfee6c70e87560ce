-- uses: source_rows=distinct_rows, measurements
SELECT upload_id, line_no, patient_id, hand, condition, attribute, value,
       q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM measurements
JOIN (SELECT patient_id, hand, condition, attribute,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM measurements WHERE isfinite(value) GROUP BY ALL HAVING count(*) >= 5)
    USING (patient_id, hand, condition, attribute)
WHERE isfinite(value) AND (value < fence_low - 1e-9 OR value > fence_high + 1e-9)
