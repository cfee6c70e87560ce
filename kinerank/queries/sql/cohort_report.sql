-- uses: patient_values=result_values, cohort_mean_sem, cohort_distribution
SELECT * RENAME (attribute_name AS attribute)
FROM (SELECT * FROM cohort_mean_sem
      JOIN cohort_distribution USING (metric_name, hand, attribute_name, n_values))
