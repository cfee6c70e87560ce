-- The three results as patient values.
-- uses: results
SELECT output_name AS metric_name, hand, attribute AS attribute_name, patient_id,
       if(isfinite(r.value), r.value, NULL) AS value
FROM results r
