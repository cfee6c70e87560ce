-- The two cells of each data record.
-- uses: csv_cells, csv_headers
SELECT file_id,
       record_no::INTEGER AS line_no,
       max(cell) FILTER (column_no = attribute_column) AS attribute_raw,
       max(cell) FILTER (column_no = value_column) AS value_raw
FROM csv_cells JOIN csv_headers USING (file_id) WHERE record_no > 0 GROUP BY ALL
