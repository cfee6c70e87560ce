-- uses: source_rows=respelled_rows, best_setting
SELECT * FROM best_setting
