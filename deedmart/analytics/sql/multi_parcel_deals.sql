SELECT sale_day, sale_amt, sales_type_code, property_zip_code, count(*) AS sale_count,
    count(DISTINCT property_key) AS property_count, min(property_key) AS first_property_key,
    sum(sale_amt) - sale_amt AS overstated_amt
FROM located_sales
WHERE sale_amt > 0 AND has_property
GROUP BY sale_day, sale_amt, sales_type_code, property_zip_code
HAVING property_count >= 2
