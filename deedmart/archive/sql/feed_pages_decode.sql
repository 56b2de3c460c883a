WITH pages AS (
    FROM responses
    WHERE record_count IS NOT NULL AND ends_with(string_split(request_url, '?')[1], '/SalesHistory')
    QUALIFY response_id = min(response_id) OVER (PARTITION BY scan_id, page_skip)
),
until_end AS (
    FROM pages
    QUALIFY (page_skip > min(page_skip) FILTER (record_count < page_top) OVER (PARTITION BY scan_id)) IS NOT TRUE
)
SELECT scan_id, page_skip, body_sales.* EXCLUDE (body)
FROM until_end JOIN body_sales ON until_end.body = body_sales.body
