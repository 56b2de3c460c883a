SELECT sales_history_key, property_key, sale_day, sale_amt, lag(sales_history_key) OVER history AS previous_key,
    lag(sale_day) OVER history AS previous_day, lag(sale_amt) OVER history AS previous_amt,
    (sale_day - previous_day)::INT AS holding_days, sale_amt::DOUBLE / previous_amt::DOUBLE AS price_ratio,
    holding_days <= 365 AS quick_resale
FROM sales
WHERE property_key IS NOT NULL AND sale_amt > 0
WINDOW history AS (PARTITION BY property_key ORDER BY sale_day, feed_pos)
QUALIFY previous_day IS NOT NULL
