SELECT property_zip_code, date_trunc('month', sale_day)::DATE AS sale_month, count(*) AS sale_count,
    coalesce(sum(sale_amt), 0) AS amount_sum
FROM latest_sale_deliveries LEFT JOIN properties USING (property_key)
GROUP BY ALL
