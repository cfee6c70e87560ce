-- uses: measurements
WITH trials AS (
    SELECT attribute, trial_value, count(*) OVER cell AS size, avg(trial_value) OVER cell AS centre
    FROM (SELECT patient_id, hand, condition, file_name, attribute, avg(value) AS trial_value
          FROM measurements JOIN attribute_catalog ON attribute_name = attribute
          WHERE isfinite(value) GROUP BY ALL)
    WINDOW cell AS (PARTITION BY patient_id, hand, condition, attribute)
    QUALIFY size > 1
), squares AS (
    SELECT attribute,
           round(sum(1 / size))::BIGINT AS n_cells,
           count(*) AS n_trials,
           sum((trial_value - centre) ^ 2) / (n_trials - n_cells) AS w,
           var_pop(centre) * n_trials / (n_cells - 1) AS b,
           (n_trials - sum(size) / n_trials) / (n_cells - 1) AS m
    FROM trials GROUP BY attribute
)
SELECT attribute, n_cells, n_trials, sqrt(w) AS within_sd,
       if(b + (m - 1) * w < 1e-18, NULL, (b - w) / (b + (m - 1) * w)) AS icc
FROM squares WHERE n_cells > 1
