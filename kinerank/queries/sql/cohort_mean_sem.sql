-- uses: patient_values
SELECT metric_name, hand, attribute_name, n_patients,
       count(value) AS n_values,
       avg(value) AS mean_value,
       stddev_samp(value) / sqrt(count(value)) AS sem,
       row_number() OVER (PARTITION BY metric_name, hand
                          ORDER BY round(avg(value), 9) DESC NULLS LAST, attribute_name) AS bar_pos
FROM patient_values
JOIN (SELECT metric_name, hand, count(DISTINCT patient_id) AS n_patients
      FROM patient_values GROUP BY ALL) USING (metric_name, hand)
GROUP BY metric_name, hand, attribute_name, n_patients
