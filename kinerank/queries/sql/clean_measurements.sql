-- uses: measurements
SELECT upload_id, line_no, patient_id, file_name, hand, condition, attribute, value
FROM measurements
