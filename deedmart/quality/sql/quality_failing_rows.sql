WITH tested AS (
    SELECT sales_history_key, count(*) AS failing_rows, sale_amt
    FROM sales JOIN dim_sales_type USING (sales_type_code)
    GROUP BY ALL
)
SELECT 'unique' AS test_name, * FROM tested WHERE sales_history_key IS NOT NULL AND failing_rows > 1
UNION ALL SELECT 'not_null', * FROM tested WHERE sales_history_key IS NULL
UNION ALL SELECT 'sale_amount', * FROM tested WHERE sale_amt < 0
