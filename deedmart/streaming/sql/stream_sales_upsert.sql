SELECT sales_history_key, update_id, fetched_at, property_key, real_estate_property_code, sales_type_code, sale_day,
    sale_amt, update_count, first_fetched_at
FROM latest_sale_deliveries
    JOIN (
        SELECT sales_history_key, count(*) AS update_count, min(fetched_at) AS first_fetched_at
        FROM sale_deliveries
        GROUP BY ALL
    ) USING (sales_history_key)
