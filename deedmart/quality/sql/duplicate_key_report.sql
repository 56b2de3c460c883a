WITH records AS (
    SELECT 'sales' AS dataset, sales_history_key AS natural_key, feed_pos, to_json(t) AS record
    FROM (SELECT * REPLACE (sale_amt::VARCHAR AS sale_amt) FROM sales_history) t
    UNION ALL SELECT 'dwellings_interior', improvement_interior_key, feed_pos, to_json(t) FROM dwelling_interiors t
    UNION ALL SELECT 'property', property_key, feed_pos, to_json(t) FROM property_records t
),
repeated AS (
    SELECT dataset, natural_key, count(*) AS copies, min(feed_pos) AS first_pos, max(feed_pos) AS last_pos,
        list(DISTINCT json_merge_patch(record, '{"feed_pos": null}')) AS variants
    FROM records
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT dataset, natural_key, copies, len(variants) AS versions, first_pos, last_pos,
    coalesce(array_to_string(list_sort([
        name FOR name IN json_keys(variants[1])
        IF list_unique([coalesce(json_extract(variant, name), 'null') FOR variant IN variants]) > 1
    ]), ','), '') AS differing_columns
FROM repeated
