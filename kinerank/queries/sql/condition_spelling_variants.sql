-- uses: label_trials
SELECT *, count(*) OVER (PARTITION BY patient_id, standard_condition) AS n_spellings
FROM (SELECT patient_id, condition,
             concat_ws(' - ', med_state, dbs_state,
                       if(program ILIKE 'pr%', 'Pr', 'Level')
                           || coalesce(nullif(ltrim(regexp_extract(program, '\d+'), '0'), ''), '0'))
                 AS standard_condition,
             count(*) AS n_trials
      FROM label_trials WHERE hand IS NOT NULL AND program IS NOT NULL GROUP BY ALL)
QUALIFY n_spellings > 1
