WITH subjects AS (
    SELECT property_key, sale_year, property_zip_code, property_class_type_dsc, area, sale_amt
    FROM properties JOIN areas USING (real_estate_property_code) JOIN sales USING (property_key)
    WHERE sale_amt > 0
    QUALIFY row_number() OVER (PARTITION BY property_key, sale_year ORDER BY sale_day DESC, sales.feed_pos DESC) = 1
)
SELECT subject.property_key, sale_year,
    (row_number() OVER (
        PARTITION BY subject.property_key, sale_year ORDER BY abs(subject.area - other.area), other.property_key
    ))::INT AS comp_rank,
    other.property_key AS comp_property_key, abs(subject.area - other.area) AS area_gap, other.sale_amt AS comp_amt
FROM subjects AS subject JOIN subjects AS other USING (sale_year, property_zip_code, property_class_type_dsc)
WHERE subject.property_key != other.property_key
QUALIFY comp_rank <= 3
