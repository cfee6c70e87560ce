-- uses: trial_means, condition_keys
SELECT patient_id, hand, condition,
       row_number() OVER (PARTITION BY patient_id, hand ORDER BY condition_key, condition)
           AS row_pos,
       max(mean_value) FILTER (attribute = 'MeanAmplitude') AS meanamplitude,
       max(mean_value) FILTER (attribute = 'StdAmplitude') AS stdamplitude,
       max(mean_value) FILTER (attribute = 'MeanSpeed') AS meanspeed,
       max(mean_value) FILTER (attribute = 'StdSpeed') AS stdspeed,
       max(mean_value) FILTER (attribute = 'MeanRMSVelocity') AS meanrmsvelocity,
       max(mean_value) FILTER (attribute = 'StdRMSVelocity') AS stdrmsvelocity,
       max(mean_value) FILTER (attribute = 'MeanOpeningSpeed') AS meanopeningspeed,
       max(mean_value) FILTER (attribute = 'StdOpeningSpeed') AS stdopeningspeed,
       max(mean_value) FILTER (attribute = 'MeanClosingSpeed') AS meanclosingspeed,
       max(mean_value) FILTER (attribute = 'StdClosingSpeed') AS stdclosingspeed,
       max(mean_value) FILTER (attribute = 'MeanCycleDuration') AS meancycleduration,
       max(mean_value) FILTER (attribute = 'StdCycleDuration') AS stdcycleduration,
       max(mean_value) FILTER (attribute = 'RangeCycleDuration') AS rangecycleduration,
       max(mean_value) FILTER (attribute = 'Frequency') AS frequency,
       max(mean_value) FILTER (attribute = 'AmplitudeDecay') AS amplitudedecay,
       max(mean_value) FILTER (attribute = 'VelocityDecay') AS velocitydecay,
       max(mean_value) FILTER (attribute = 'RateDecay') AS ratedecay,
       max(mean_value) FILTER (attribute = 'CVAmplitude') AS cvamplitude,
       max(mean_value) FILTER (attribute = 'CVCycleDuration') AS cvcycleduration,
       max(mean_value) FILTER (attribute = 'CVSpeed') AS cvspeed,
       max(mean_value) FILTER (attribute = 'CVRMSVelocity') AS cvrmsvelocity,
       max(mean_value) FILTER (attribute = 'CVOpeningSpeed') AS cvopeningspeed,
       max(mean_value) FILTER (attribute = 'CVClosingSpeed') AS cvclosingspeed,
       count(mean_value) FILTER (attribute_name IS NULL) AS n_other
FROM trial_means
JOIN condition_keys USING (condition)
LEFT JOIN attribute_catalog ON attribute_name = attribute
GROUP BY patient_id, hand, condition, condition_key
