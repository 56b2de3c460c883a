SELECT grouping(sale_year, property_city_name, sales_type_code)::INT AS total_level, sale_year, property_city_name,
    sales_type_code, count(*) AS sale_count, count(DISTINCT property_key) AS property_count,
    sum(sale_amt) AS amount_sum
FROM located_sales
GROUP BY CUBE (sale_year, property_city_name, sales_type_code)
HAVING count(*) > 0
