WITH archived AS (
    FROM chunks WHERE zone = 'Landing_Zone' AND dataset = 'sales' AND record_count IS NOT NULL
),
steps AS (
    SELECT process_date, lag(process_date) OVER (ORDER BY process_date) AS previous_date
    FROM (SELECT DISTINCT process_date FROM archived)
    QUALIFY previous_date IS NOT NULL
),
snapshots AS (
    SELECT process_date AS day, sales_history_key, sale_amt,
        struct_pack(property_key, real_estate_property_code, sales_type_code, sales_type_dsc, sale_amt, sale_date)
            AS content
    FROM archived JOIN body_sales USING (body)
    WHERE sales_history_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY process_date, sales_history_key ORDER BY object_key, record_index) = 1
)
SELECT process_date, previous_date, sales_history_key,
    CASE WHEN older.day IS NULL THEN 'inserted' WHEN newer.day IS NULL THEN 'deleted' ELSE 'changed' END AS change_type,
    older.sale_amt AS old_amt, newer.sale_amt AS new_amt
FROM (FROM steps JOIN snapshots ON day = previous_date) AS older
    FULL JOIN (FROM steps JOIN snapshots ON day = process_date) AS newer
        USING (process_date, previous_date, sales_history_key)
WHERE older.content IS DISTINCT FROM newer.content
