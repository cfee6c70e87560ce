-- One scenario for each recording session, named by its start.
-- uses: source_rows, measurements
WITH pauses AS (
    SELECT *,
           epoch_us(recorded_at)
               - lag(epoch_us(recorded_at)) OVER (PARTITION BY patient_id ORDER BY recorded_at)
                   AS pause
    FROM (SELECT DISTINCT patient_id, recorded_at FROM source_rows WHERE recorded_at IS NOT NULL)
), sessions AS (
    SELECT *,
           max(if(pause <= 7200e6, NULL, recorded_at))
               OVER (PARTITION BY patient_id ORDER BY recorded_at) AS scenario
    FROM pauses
)
SELECT patient_id, hand, scenario, 'Med Off - DBS Off' AS baseline, 0.1::DOUBLE AS shrinkage,
       condition, attribute, nullif(avg(value), 'nan'::DOUBLE) AS mean_value
FROM measurements JOIN sessions USING (patient_id, recorded_at)
GROUP BY patient_id, hand, scenario, condition, attribute
QUALIFY count(mean_value) OVER (PARTITION BY patient_id, hand, scenario, condition) > 0
