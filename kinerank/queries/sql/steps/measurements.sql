-- The rows with a hand and an attribute.
-- uses: typed_rows
SELECT * FROM typed_rows WHERE hand IS NOT NULL AND attribute IS NOT NULL
