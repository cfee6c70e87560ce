-- The delivered rows without their repeats.
SELECT DISTINCT * FROM trials_raw
