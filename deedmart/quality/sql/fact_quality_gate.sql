WITH results AS (
    SELECT 'sales_history_key' AS column_name, 'unique' AS test_name, count(*) AS failures
    FROM (SELECT 1 FROM fact_sales GROUP BY sales_history_key HAVING count(sales_history_key) > 1)
    UNION ALL SELECT 'sales_history_key', 'not_null', count(*) FROM fact_sales WHERE sales_history_key IS NULL
    UNION ALL SELECT 'sale_amt', 'sale_amount', count(*) FROM fact_sales WHERE sale_amt < 0
)
SELECT 'fact_sales' AS model, *, failures = 0 AS passed, max(failures) OVER () = 0 AS gate_open FROM results
