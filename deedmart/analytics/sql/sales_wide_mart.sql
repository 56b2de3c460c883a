SELECT sales_history_key, property_key, real_estate_property_code, sale_day, sale_year, sales_type_dsc, sale_amt,
    property_class_type_dsc, property_street_nbr_name_text, property_unit_nbr, property_city_name,
    property_zip_code, lot_size_qty, bedroom_cnt, bathroom_cnt
FROM located_sales LEFT JOIN rooms USING (real_estate_property_code)
