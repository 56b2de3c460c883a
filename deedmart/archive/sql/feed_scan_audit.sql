WITH attempts AS (
    SELECT scan_id, arg_min(feed_name, response_id) AS feed_name, count(*) AS responses,
        count(*) - count(record_count) AS failed_responses
    FROM responses
    GROUP BY ALL
)
SELECT scan_id, attempts.feed_name, responses, failed_responses,
    coalesce(sum(record_count) FILTER ((page_skip > end_skip) IS NOT TRUE), 0)::BIGINT AS loaded_records,
    coalesce(sum(record_count) FILTER (page_skip > end_skip), 0)::BIGINT AS records_past_end,
    max(page_skip + record_count) FILTER (page_skip = end_skip) AS expected_records,
    coalesce(loaded_records = expected_records AND records_past_end = 0, false) AS complete
FROM attempts LEFT JOIN counted_pages USING (scan_id) LEFT JOIN scan_ends USING (scan_id)
GROUP BY scan_id, attempts.feed_name, responses, failed_responses
