SELECT scan_id, page_skip, 'failed' AS reason, count(*) AS attempts,
    arg_max_null(http_status, response_id) AS last_status
FROM responses LEFT JOIN scan_ends USING (scan_id)
WHERE end_skip IS NULL OR page_skip < end_skip
GROUP BY scan_id, page_skip
HAVING count(record_count) = 0
UNION ALL
SELECT scan_id, page_skip, 'continue', 0, NULL
FROM (SELECT scan_id, max(page_skip + page_top) AS page_skip FROM responses GROUP BY scan_id)
    ANTI JOIN scan_ends USING (scan_id)
    ANTI JOIN responses USING (scan_id, page_skip)
