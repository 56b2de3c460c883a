WITH past AS (
    SELECT property_class_type_dsc AS class, date_trunc('month', sale_day)::DATE AS sale_month, sale_amt
    FROM located_sales
    WHERE sale_day < DATE '2025-01-01'
),
grid AS (
    SELECT class, unnest(generate_series(DATE '1980-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS sale_month
    FROM (SELECT DISTINCT class FROM past)
),
months AS (
    SELECT grid.class AS property_class_type_dsc, grid.sale_month, count(past.sale_month) AS sale_count,
        coalesce(sum(sale_amt), 0) AS amount_sum
    FROM grid LEFT JOIN past ON past.class IS NOT DISTINCT FROM grid.class AND past.sale_month = grid.sale_month
    GROUP BY ALL
)
SELECT *, (sum(sale_count) OVER last_twelve)::BIGINT AS trailing_count,
    sum(amount_sum) OVER last_twelve AS trailing_amount, lag(sale_count, 12) OVER series AS year_ago_count
FROM months
WINDOW series AS (PARTITION BY property_class_type_dsc ORDER BY sale_month),
    last_twelve AS (PARTITION BY property_class_type_dsc ORDER BY sale_month ROWS 11 PRECEDING)
