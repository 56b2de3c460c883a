SELECT sales_history_key, property_zip_code, sale_day, sale_amt, count(*) OVER market AS market_count,
    (sum(sale_amt) OVER market)::DOUBLE / count(*) OVER market AS market_mean,
    sale_amt::DOUBLE / market_mean AS price_ratio
FROM located_sales
WHERE sale_amt > 0 AND has_property
WINDOW market AS (
    PARTITION BY property_zip_code ORDER BY sale_day
    RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
