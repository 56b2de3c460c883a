SELECT * FROM dim_sales_type
