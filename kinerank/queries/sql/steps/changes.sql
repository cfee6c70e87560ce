-- Every candidate against the baseline.
-- uses: grid
SELECT c.*,
       b.mean_value AS baseline_value,
       nullif(c.mean_value - b.mean_value, 'nan'::DOUBLE) AS raw_change,
       if(better_when = 'lower', -raw_change, raw_change) AS improvement,
       coalesce(display_name, attribute) AS display_name,
       catalog_pos
FROM grid c
JOIN grid b USING (patient_id, hand, scenario, attribute)
LEFT JOIN attribute_catalog ON attribute_name = attribute
WHERE b.condition = b.baseline AND c.condition <> c.baseline
