-- uses: ranking
WITH scored AS (
    SELECT *, arg_min(score, rank) OVER (PARTITION BY patient_id, hand) - score AS loss
    FROM ranking WHERE score IS NOT NULL
)
SELECT patient_id, condition, (l.score + r.score) / 2 AS mean_score,
       l.score AS left_score, r.score AS right_score, l.loss AS left_loss, r.loss AS right_loss
FROM scored l JOIN scored r USING (patient_id, condition, condition_key)
WHERE l.hand = 'Left' AND r.hand = 'Right'
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY round(mean_score, 9) DESC, condition_key, condition) = 1
