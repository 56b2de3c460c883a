SELECT * FROM fact_sales WHERE sales_history_key IS NOT NULL AND coalesce(sale_amt, 0) >= 0
