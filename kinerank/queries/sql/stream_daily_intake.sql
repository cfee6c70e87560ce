-- uses: typed_rows
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
       coalesce(f.site_code, 'unknown') AS site_code,
       count(*) AS n_rows,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(recorded_at) > 86400e6) AS n_late,
       count(*) FILTER (hand IS NULL) AS n_no_hand,
       count(*) FILTER (value IS NULL) AS n_no_value,
       count(*) FILTER (attribute_name IS NULL) AS n_unknown
FROM typed_rows
LEFT JOIN patient_folders f USING (patient_id)
LEFT JOIN attribute_catalog ON attribute_name = attribute
GROUP BY ALL
