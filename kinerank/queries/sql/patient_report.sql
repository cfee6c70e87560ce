-- uses: baselines=chosen_baselines, engineering_view, clinical_view
SELECT patient_id, view_name, condition, attribute, baseline, display_name, row_pos, col_pos,
       improvement, color_limit, is_best, is_pinned
FROM (SELECT *, 'engineering' AS view_name FROM engineering_view
      UNION ALL SELECT *, 'clinical' FROM clinical_view)
JOIN baselines USING (patient_id) WHERE hand = 'Right'
