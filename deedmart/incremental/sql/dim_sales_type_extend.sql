SELECT *, false AS is_new FROM dim_sales_type
UNION ALL
SELECT sales_type_code, sales_type_dsc,
    ((SELECT count(*) FROM dim_sales_type) + row_number() OVER (ORDER BY min(update_id)))::INT, true
FROM sale_deliveries ANTI JOIN dim_sales_type USING (sales_type_code, sales_type_dsc)
GROUP BY sales_type_code, sales_type_dsc
