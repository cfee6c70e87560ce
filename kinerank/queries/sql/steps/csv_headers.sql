-- Where each file has its two columns.
-- uses: csv_cells
SELECT file_id,
       count(*) AS width,
       min(column_no) FILTER (cell = 'Attribute') AS attribute_column,
       min(column_no) FILTER (cell = 'Value') AS value_column
FROM csv_cells WHERE record_no = 0 GROUP BY file_id
