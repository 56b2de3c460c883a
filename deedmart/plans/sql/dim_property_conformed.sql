SELECT property_key, real_estate_property_code, legal_dsc, lot_size_qty, property_street_nbr_name_text,
    property_unit_nbr, property_city_name, property_zip_code,
    min(property_class_type_key) AS property_class_type_key,
    NULL::DATE AS expiration_date, NULL::DATE AS effective_date, NULL::BIGINT AS property_sur_key
FROM dim_property
WHERE property_key IS NOT NULL AND length(COLUMNS('^legal_|^property_(street|unit|city|zip)_')) <= 255
GROUP BY ALL
