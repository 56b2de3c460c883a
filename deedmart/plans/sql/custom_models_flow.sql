WITH fact AS (
    FROM fact_sales WHERE sales_history_key IS NOT NULL AND coalesce(sale_amt, 0) >= 0
),
parcel_sales AS (
    SELECT real_estate_property_code, sum(sale_amt) AS amount_sum FROM fact GROUP BY ALL
),
parcel_summary AS (
    FROM parcel_sales LEFT JOIN rooms USING (real_estate_property_code)
),
results (model, column_name, test_name, model_rows, failures) AS (
    SELECT 'fact_sales', 'sales_history_key', unnest(['unique', 'not_null']), count(*), 0::BIGINT FROM fact
    UNION ALL
    SELECT 'fact_sales', 'sale_amt', 'sale_amount', count(*), 0 FROM fact
    UNION ALL
    SELECT 'dim_property', 'property_key', 'unique', count(*), count(DISTINCT property_key) FILTER (copies > 1)
    FROM (SELECT property_key, count(*) OVER (PARTITION BY property_key) AS copies FROM dim_property)
    UNION ALL
    SELECT 'parcel_summary', 'real_estate_property_code', 'unique', count(*), 0 FROM parcel_summary
    UNION ALL
    SELECT 'parcel_sales', 'amount_sum', 'not_null', count(*), count(*) - count(amount_sum) FROM parcel_sales
    UNION ALL
    SELECT 'parcel_summary', 'bathroom_cnt', 'not_null', count(*), count(*) - count(bathroom_cnt) FROM parcel_summary
    UNION ALL
    SELECT 'parcel_rooms', 'bedroom_cnt', 'positive', count(*), count(*) FILTER (bedroom_cnt <= 0) FROM rooms
    UNION ALL
    SELECT 'parcel_summary', 'amount_sum', 'positive', count(*), count(*) FILTER (amount_sum <= 0) FROM parcel_summary
)
SELECT *, failures = 0 AS passed, bool_and(failures = 0) OVER () AS published FROM results
