WITH records AS (
    SELECT 'sales' AS dataset, sales_history_key AS key, json_extract(to_json(t), '$.*') AS cells
    FROM (SELECT * EXCLUDE (sale_note, sale_day, parcel) FROM raw_sales WHERE sale_day > DATE '1980-01-01') t
    UNION ALL
    SELECT 'dwellings_interior', improvement_interior_key, json_extract(to_json(t), '$.*') FROM dwelling_interiors t
    UNION ALL
    SELECT 'property_class', property_class_type_key, json_extract(to_json(t), '$.*') FROM property_classes t
    UNION ALL
    SELECT 'property', property_key, json_extract(to_json(t), '$.*') FROM property_records t
)
SELECT unnest(['Landing_Zone', 'Working_Zone']) AS zone, dataset, DATE '2025-01-01' AS process_date,
    count(cells) AS record_count, count(DISTINCT key) AS key_count,
    coalesce(sum(len([cell FOR cell IN cells IF json_type(cell) = 'NULL'])), 0)::BIGINT AS null_values,
    coalesce(sum(list_sum([length(cell ->> '$') FOR cell IN cells IF json_type(cell) = 'VARCHAR'])), 0)::BIGINT
        AS text_chars
FROM (VALUES ('sales'), ('dwellings_interior'), ('property_class'), ('property')) AS feeds (dataset)
    LEFT JOIN records USING (dataset)
GROUP BY dataset
