-- One scenario for each shrinkage.
-- uses: usual_means
SELECT m.* REPLACE (pct::VARCHAR AS scenario, pct / 100 AS shrinkage)
FROM (SELECT *, unnest([0, 10, 25, 50, 75, 100]) AS pct FROM usual_means) m
