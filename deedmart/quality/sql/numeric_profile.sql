WITH lists AS (
    SELECT 'sales_history' AS table_name, 'sale_amt' AS column_name, list(sale_amt::DOUBLE) AS cells FROM sales
    UNION ALL SELECT 'property_records', 'lot_size_qty', list(lot_size_qty::DOUBLE) FROM properties
    UNION ALL SELECT 'dwelling_interiors', *
    FROM (SELECT list(COLUMNS('_qty$|_cnt$')::DOUBLE) FROM interiors)
        UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cell) AS value_count, avg(cell) AS mean_value, stddev_samp(cell) AS std_value,
    min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25, quantile_cont(cell, 0.5) AS p50,
    quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM (SELECT table_name, column_name, unnest(coalesce(cells, [NULL])) AS cell FROM lists)
GROUP BY ALL
