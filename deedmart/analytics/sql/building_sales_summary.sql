WITH flats AS (
    SELECT property_key, property_zip_code,
        trim(regexp_replace(
            translate(property_street_nbr_name_text, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            ' +', ' ', 'g'
        ), ' ') AS address
    FROM properties
    WHERE property_key IS NOT NULL AND regexp_matches(address, '^[0-9]')
)
SELECT property_zip_code, address, count(DISTINCT property_key) AS property_count, count(feed_pos) AS sale_count,
    count(DISTINCT property_key) FILTER (feed_pos IS NOT NULL) AS properties_sold, sum(sale_amt) AS amount_sum,
    max(sale_day) AS last_sale_day
FROM flats LEFT JOIN sales USING (property_key)
GROUP BY ALL
HAVING property_count >= 2
