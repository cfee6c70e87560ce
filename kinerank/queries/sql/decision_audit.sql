-- uses: source_rows=all_visits, means=means_by_decision, ranking, decided_hands
SELECT decision_id, d.hand, d.patient_id, setting, best.condition AS recommended,
       best.score AS recommended_score, own.rank AS setting_rank, best.score - own.score AS loss,
       CASE WHEN recommended_score IS NULL THEN 'no_recommendation'
            WHEN setting_rank IS NULL THEN 'not_ranked'
            WHEN loss IS NULL THEN 'unscored'
            WHEN setting_rank = 1 THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM decided_hands d
LEFT JOIN ranking best ON best.scenario = decision_id AND best.hand = d.hand AND best.rank = 1
LEFT JOIN ranking own ON own.scenario = decision_id AND own.hand = d.hand AND own.condition = setting
