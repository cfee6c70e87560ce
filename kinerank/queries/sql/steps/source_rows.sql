-- The rows to analyse: by default all that were delivered as rows.
SELECT * FROM trials_raw
