-- uses: ranking
SELECT hand, condition, count(*) AS n_tested, count(score) AS n_scored,
       count(score) FILTER (rank = 1) AS n_best, n_best / nullif(n_scored, 0) AS win_rate,
       avg(score) AS mean_score, median(score) AS median_score
FROM ranking GROUP BY hand, condition
