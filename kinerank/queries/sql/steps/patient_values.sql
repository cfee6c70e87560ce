-- Each patient's value in each group: by default from the reported metrics.
SELECT metric_name, coalesce(hand, 'Both') AS hand, attribute_name, patient_id,
       avg(metric_value) FILTER (isfinite(metric_value)) AS value
FROM cohort_metrics GROUP BY ALL
