SELECT dataset, feed_pos, natural_key, reason, if(reason = 'repeat', first_pos, NULL) AS first_pos,
    real_estate_property_code AS raw_code
FROM fates
WHERE reason IS NOT NULL
