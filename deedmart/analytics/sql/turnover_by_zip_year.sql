WITH stock AS (
    SELECT property_zip_code, count(property_key) AS property_stock FROM properties GROUP BY ALL
)
SELECT property_zip_code, sale_year, property_stock, count(*) AS sale_count,
    count(DISTINCT property_key) AS properties_sold, properties_sold / property_stock AS turnover_rate
FROM located_sales JOIN stock USING (property_zip_code)
GROUP BY property_zip_code, sale_year, property_stock
