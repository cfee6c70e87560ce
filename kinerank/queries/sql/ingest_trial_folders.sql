-- uses: source_rows=read_trials, measurements
SELECT patient_id, file_name, line_no, hand, condition, attribute, value FROM measurements
