WITH lists AS (
    SELECT 'sales_history' AS table_name, *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM sales_history)
        UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dwelling_interiors', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM dwelling_interiors)
        UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'property_records', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM property_records)
        UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'property_classes', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM property_classes)
        UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT table_name, column_name, coalesce(len(cells), 0) AS row_count, unnest(coalesce(cells, [NULL])) AS cell,
        CASE
            WHEN ends_with(column_name, '_key') THEN 'bigint'
            WHEN regexp_matches(column_name, '_qty$|_cnt$') THEN 'int'
            WHEN column_name = 'sale_amt' THEN 'decimal(18,2)'
            ELSE 'string'
        END AS data_type
    FROM lists
    WHERE column_name != 'feed_pos'
)
SELECT table_name, column_name, data_type, row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, count(cell) - count(DISTINCT cell) AS duplicate_count,
    if(data_type = 'string', count(*) FILTER (regexp_full_match(cell, ' *')), NULL) AS blank_count,
    if(data_type = 'string', max(length(cell)), NULL)::INT AS max_length
FROM cells
GROUP BY table_name, column_name, data_type, row_count
