-- uses: changes, best_setting
SELECT patient_id, hand, attribute, improvement,
       if(stddev_samp(improvement) OVER cohort > 1e-9,
          greatest(-4, least(4, (improvement - avg(improvement) OVER cohort)
                                    / stddev_samp(improvement) OVER cohort)),
          0) AS z_score
FROM (SELECT * FROM changes JOIN best_setting USING (patient_id, hand, condition)
      WHERE score IS NOT NULL AND catalog_pos IS NOT NULL AND isfinite(improvement)
      QUALIFY count(*) OVER (PARTITION BY patient_id, hand)
          = (SELECT count(*) FROM attribute_catalog))
WINDOW cohort AS (PARTITION BY attribute)
