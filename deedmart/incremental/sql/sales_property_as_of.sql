WITH states AS (
    SELECT *, 'update' AS origin FROM property_deliveries
    UNION ALL BY NAME
    SELECT *, 'initial' AS origin, TIMESTAMP '0001-01-01' AS fetched_at FROM properties
)
SELECT sales_history_key, sale.property_key, sale_day, sale_amt, property_class_type_dsc, property_zip_code,
    lot_size_qty, coalesce(origin, 'none') AS origin
FROM latest_sale_deliveries AS sale
    LEFT JOIN states ON states.property_key = sale.property_key AND states.fetched_at::DATE <= sale_day
QUALIFY row_number() OVER (PARTITION BY sales_history_key ORDER BY states.fetched_at DESC, states.update_id DESC) = 1
