-- What each file name says.
-- uses: source_rows
SELECT file_name,
       if(regexp_matches(file_name, '(?i)med[_[:space:]]*on'), 'Med On', 'Med Off') AS med_state,
       if(regexp_matches(file_name, '(?i)dbs[_[:space:]]*on'), 'DBS On', 'DBS Off') AS dbs_state,
       nullif(replace(regexp_extract(file_name, '(?i)pr\d+|level[_[:space:]]?\d+'), '_', ' '), '')
           AS program,
       concat_ws(' - ', med_state, dbs_state, program) AS condition,
       CASE WHEN regexp_matches(file_name, '(?i)left') THEN 'Left'
            WHEN regexp_matches(file_name, '(?i)right') THEN 'Right' END AS hand,
       CASE WHEN dbs_state = 'DBS Off' THEN 0
            WHEN program IS NULL THEN 100
            ELSE coalesce(try_cast(regexp_extract(program, '\d+') AS BIGINT), 9223372036854775807)
       END AS condition_key
FROM (SELECT file_name FROM source_rows UNION SELECT file_name FROM trial_files)
