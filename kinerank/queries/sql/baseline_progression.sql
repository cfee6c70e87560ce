-- uses: source_rows=all_visits, measurements
WITH points AS (
    SELECT patient_id, hand, attribute, better_when,
           (recorded_at AT TIME ZONE 'UTC')::DATE AS day, avg(value) AS mean
    FROM measurements JOIN attribute_catalog ON attribute_name = attribute
    WHERE condition = 'Med Off - DBS Off' AND isfinite(value) AND recorded_at IS NOT NULL
    GROUP BY ALL
)
SELECT patient_id, hand, attribute, count(DISTINCT a.day) + 1 AS n_days,
       min(a.day) AS first_day, max(b.day) AS last_day,
       365.25 * median((b.mean - a.mean) / (b.day - a.day)) AS yearly_change,
       if(better_when = 'lower', -yearly_change, yearly_change) AS yearly_improvement
FROM points a JOIN points b USING (patient_id, hand, attribute, better_when)
WHERE a.day < b.day
GROUP BY patient_id, hand, attribute, better_when
