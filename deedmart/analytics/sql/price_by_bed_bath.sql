SELECT sale_year, bedroom_cnt, bathroom_cnt, count(*) AS sale_count, min(sale_amt) AS min_amt,
    max(sale_amt) AS max_amt, sum(sale_amt)::DOUBLE / count(*) AS mean_amt
FROM sales LEFT JOIN rooms USING (real_estate_property_code)
WHERE sale_amt > 0
GROUP BY ALL
