WITH sightings AS (
    SELECT *, DATE '2025-01-01' AS effective_date FROM interiors
    UNION ALL BY NAME
    SELECT *, fetched_at::DATE AS effective_date
    FROM interior_deliveries
    WHERE effective_date > DATE '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY improvement_interior_key, effective_date ORDER BY fetched_at DESC, update_id DESC
    ) = 1
),
versions AS (
    SELECT improvement_interior_key, effective_date, feed_pos, update_id,
        struct_pack(*COLUMNS('^real_estate_|_qty$|_cnt$|^floor_')) AS content
    FROM sightings
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY improvement_interior_key ORDER BY effective_date)
)
SELECT improvement_interior_key, unnest(content),
    lead(effective_date - 1, 1, DATE '2200-12-31') OVER (PARTITION BY improvement_interior_key ORDER BY effective_date)
        AS expiration_date,
    effective_date, row_number() OVER (ORDER BY feed_pos NULLS LAST, update_id) - 1 AS dwellings_interior_sur_key
FROM versions
