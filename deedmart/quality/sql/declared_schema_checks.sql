SELECT table_name, key_column, count(nulls) AS row_count, count(nulls) - count(key) AS null_keys,
    count(DISTINCT key) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (list_max(text_lengths) > 255) AS long_text_rows,
    count(*) FILTER (list_min(integers) < -2147483648 OR list_max(integers) > 2147483647) AS wide_integer_rows,
    null_keys + repeated_keys + long_text_rows + wide_integer_rows = 0 AS passed
FROM star_tables
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS copies FROM star_rows) USING (table_name)
GROUP BY table_name, key_column
