WITH quarters AS (
    SELECT sale_date_key, min(cal_year) AS cal_year, min(cal_quarter) AS cal_quarter FROM dim_sale_date GROUP BY ALL
)
SELECT cal_year, cal_quarter, sales_type_key, sales_type_code, sales_type_dsc, count(*) AS sale_count,
    count(*) FILTER (coalesce(sale_amt, 0) <= 0) AS unpriced_count,
    coalesce(sum(sale_amt) FILTER (sale_amt > 0), 0) AS amount_sum,
    count(*) / sum(count(*)) OVER (PARTITION BY cal_year, cal_quarter) AS sale_share
FROM fact_sales LEFT JOIN quarters USING (sale_date_key) JOIN dim_sales_type USING (sales_type_key)
GROUP BY cal_year, cal_quarter, sales_type_key, sales_type_code, sales_type_dsc
