SELECT table_name, count(nulls) AS source_rows, count(nulls) AS copied_rows, column_count,
    coalesce(sum(nulls), 0)::BIGINT AS null_values, coalesce(sum(list_sum(text_lengths)), 0)::BIGINT AS text_chars
FROM star_tables LEFT JOIN star_rows USING (table_name)
GROUP BY ALL
