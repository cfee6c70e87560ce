-- uses: source_rows=read_trials, typed_rows
SELECT file_id, patient_id, file_name,
       min(file_id) OVER copies AS first_file_id,
       count(*) OVER copies AS n_files,
       count(DISTINCT patient_id) OVER copies AS n_patients
FROM (SELECT file_id, patient_id, file_name,
             list_sort(list(DISTINCT {'attribute': attribute, 'value': value})) AS content
      FROM typed_rows WHERE attribute IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
WHERE len(content) >= 5
WINDOW copies AS (PARTITION BY content)
QUALIFY n_files > 1
