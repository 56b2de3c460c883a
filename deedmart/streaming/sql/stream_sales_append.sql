SELECT update_id, fetched_at, sales_history_key, property_key, real_estate_property_code, sales_type_code, sale_day,
    sale_date_key, sale_amt
FROM sale_deliveries LEFT JOIN day_keys USING (sale_day)
