-- Each value with the quartiles and fences of its group.
-- uses: patient_values
SELECT *,
       q1 - 1.5 * (q3 - q1) AS fence_low,
       q3 + 1.5 * (q3 - q1) AS fence_high,
       CASE WHEN value < fence_low - 1e-9 THEN 'low' WHEN value > fence_high + 1e-9 THEN 'high' END
           AS side
FROM patient_values
JOIN (SELECT metric_name, hand, attribute_name, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM patient_values GROUP BY ALL) USING (metric_name, hand, attribute_name)
WHERE value IS NOT NULL
