-- uses: source_rows=all_visits, means=first_visit_means, weights, therapy_periods
WITH shifts AS (
    SELECT patient_id, hand, valid_from, make_timestamp(epoch_us(recorded_at))::DATE AS visit,
           attribute,
           avg(value) FILTER (condition = setting)
               - avg(value) FILTER (condition = 'Med Off - DBS Off') AS shift
    FROM therapy_periods JOIN measurements USING (patient_id, hand)
    WHERE recorded_at >= valid_from AND (valid_to IS NULL OR recorded_at < valid_to)
      AND setting <> 'Med Off - DBS Off'
    GROUP BY patient_id, hand, valid_from, visit, attribute
), visits AS (
    SELECT patient_id, hand, valid_from, visit,
           sum(weight * if(better_when = 'lower', -shift, shift)) AS benefit
    FROM shifts JOIN weights USING (patient_id, hand, attribute)
    LEFT JOIN attribute_catalog ON attribute_name = attribute
    WHERE isfinite(shift)
    GROUP BY patient_id, hand, valid_from, visit, n_responsive HAVING count(*) = n_responsive
), courses AS (
    SELECT patient_id, hand, valid_from, valid_to, setting, count(visit) AS n_visits,
           min(visit) AS first_day, arg_min(benefit, visit) AS first_benefit,
           max(visit) AS last_day, arg_max(benefit, visit) AS last_benefit,
           if(count(visit) > 1, 30 * regr_slope(benefit, visit - DATE '2024-01-01'), NULL)
               AS monthly_change
    FROM therapy_periods LEFT JOIN visits USING (patient_id, hand, valid_from)
    GROUP BY patient_id, hand, valid_from, valid_to, setting
)
SELECT *,
       CASE WHEN monthly_change IS NULL THEN 'too_few_visits'
            WHEN monthly_change < -1e-9 THEN 'fading'
            WHEN monthly_change > 1e-9 THEN 'growing'
            ELSE 'steady' END AS trend
FROM courses
