-- Every decision once for each hand that it covers.
SELECT * REPLACE (unnest(if(hand IN ('Left', 'Right'), [hand], ['Left', 'Right'])) AS hand)
FROM programmed_settings
