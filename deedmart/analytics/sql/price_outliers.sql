WITH limits AS (
    SELECT *, quantile_cont(sale_amt::DECIMAL(22, 4), 0.25) OVER peers AS q1,
        quantile_cont(sale_amt::DECIMAL(22, 4), 0.75) OVER peers AS q3
    FROM located_sales
    WHERE sale_amt > 0
    WINDOW peers AS (PARTITION BY sale_year, property_class_type_dsc)
)
SELECT sales_history_key, sale_year, property_class_type_dsc, sale_amt, q1::DOUBLE AS q1, q3::DOUBLE AS q3,
    if(sale_amt < limits.q1, 'low', 'high') AS direction
FROM limits
WHERE sale_amt NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
