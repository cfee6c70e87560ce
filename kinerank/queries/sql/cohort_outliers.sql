-- uses: fenced_values
SELECT metric_name, hand, attribute_name, patient_id, value, side,
       if(side = 'low', fence_low, fence_high) AS fence
FROM fenced_values WHERE side IS NOT NULL
