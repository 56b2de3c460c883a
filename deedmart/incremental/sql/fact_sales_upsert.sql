WITH loaded AS (
    SELECT sales_history_key, row_number() OVER (ORDER BY feed_pos) - 1 AS sur_key,
        struct_pack(property_key, real_estate_property_code, sales_type_code, sales_type_dsc, sale_day, sale_amt)
            AS content
    FROM sales
),
delivered AS (
    SELECT sales_history_key, update_id, fetched_at,
        struct_pack(property_key, real_estate_property_code, sales_type_code, sales_type_dsc, sale_day, sale_amt)
            AS content
    FROM latest_sale_deliveries
)
SELECT sales_history_key, row_number() OVER (ORDER BY sur_key NULLS LAST, update_id) - 1 AS sales_history_sur_key,
    unnest(coalesce(delivered.content, loaded.content)),
    CASE
        WHEN sur_key IS NULL THEN 'inserted'
        WHEN update_id IS NOT NULL AND delivered.content IS DISTINCT FROM loaded.content THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action,
    if(merge_action = 'unchanged', DATE '2025-01-01', fetched_at::DATE) AS etl_date
FROM loaded FULL JOIN delivered USING (sales_history_key)
