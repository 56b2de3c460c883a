SELECT table_name, load_order, count(nulls) AS row_count, count(DISTINCT key) AS key_count,
    coalesce(sum(key), 0)::DECIMAL(38, 0) AS key_sum, coalesce(sum(nulls), 0)::BIGINT AS null_values,
    sum(amount) AS amount_sum
FROM star_tables LEFT JOIN star_rows USING (table_name)
GROUP BY ALL
