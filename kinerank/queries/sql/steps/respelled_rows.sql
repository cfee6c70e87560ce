-- The delivered rows with the program in each file name spelled the standard way.
SELECT * REPLACE (
    regexp_replace(regexp_replace(file_name, '(?i)pr0*(\d)', 'Pr\1', 'g'),
                   '(?i)level[_[:space:]]?0*(\d)', 'Level\1', 'g') AS file_name)
FROM trials_raw
