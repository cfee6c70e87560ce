-- uses: duplicate_trial_files
WITH RECURSIVE links AS (
    SELECT DISTINCT a.patient_id, b.patient_id AS other
    FROM duplicate_trial_files a JOIN duplicate_trial_files b USING (first_file_id)
    WHERE a.patient_id <> b.patient_id
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.patient_id, l.other FROM reachable r JOIN links l ON l.patient_id = r.other
)
SELECT patient_id, min(other) AS group_id, count(*) AS group_size, n_linked
FROM reachable
JOIN (SELECT patient_id, count(*) AS n_linked FROM links GROUP BY patient_id) USING (patient_id)
GROUP BY patient_id, n_linked
