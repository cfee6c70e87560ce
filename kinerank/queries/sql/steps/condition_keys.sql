-- The sort key of each label.
-- uses: file_labels
SELECT DISTINCT condition, condition_key, med_state, dbs_state, program FROM file_labels
