SELECT DISTINCT sale.update_id AS sale_update_id, interior.update_id AS interior_update_id,
    parcel AS real_estate_property_code, sales_history_key, improvement_interior_key, sale_amt,
    (epoch_us(sale.fetched_at) - epoch_us(interior.fetched_at)) // 1000000 AS lead_seconds
FROM raw_sale_updates AS sale JOIN raw_interior_updates AS interior USING (parcel)
WHERE interior.fetched_at BETWEEN sale.fetched_at - INTERVAL 7 DAY AND sale.fetched_at
