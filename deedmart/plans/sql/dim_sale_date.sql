SELECT * FROM dim_sale_date
