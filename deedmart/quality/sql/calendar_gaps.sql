WITH span AS (
    SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day FROM sales
),
missing AS (
    SELECT sale_day, sale_day - (row_number() OVER (ORDER BY sale_day))::INT AS run
    FROM span ANTI JOIN day_keys USING (sale_day)
)
SELECT min(sale_day) AS gap_start, max(sale_day) AS gap_end, count(DISTINCT sale_day)::INT AS gap_days,
    count(feed_pos) AS sale_count, sum(sale_amt) AS amount_sum
FROM missing LEFT JOIN sales USING (sale_day)
GROUP BY run
