-- uses: fenced_values
SELECT metric_name, hand, attribute_name, count(*) AS n_values, q1, median, q3,
       least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high,
       count(side) AS n_outliers
FROM fenced_values GROUP BY metric_name, hand, attribute_name, q1, median, q3
