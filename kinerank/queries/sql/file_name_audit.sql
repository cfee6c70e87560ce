-- uses: label_trials
SELECT patient_id, file_name, issue, condition, hand,
       hand IS NOT NULL AND condition = 'Med Off - DBS Off' AS in_baseline
FROM (SELECT *, unnest([
          if(regexp_matches(file_name, '(?i)med[_[:space:]]*(on|off)'), NULL, 'no_med_state'),
          if(regexp_matches(file_name, '(?i)dbs[_[:space:]]*(on|off)'), NULL, 'no_dbs_state'),
          if(hand IS NULL, 'no_hand', NULL),
          if(hand = 'Left' AND regexp_matches(file_name, '(?i)right'), 'both_hands', NULL),
          if(len(regexp_extract_all(file_name, '(?i)pr\d+|level[_[:space:]]?\d+')) > 1,
             'several_programs', NULL),
          if(program IS NOT NULL AND dbs_state = 'DBS Off', 'program_while_off', NULL)]) AS issue
      FROM label_trials)
WHERE issue IS NOT NULL
