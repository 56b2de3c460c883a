SELECT scan_id, page_skip, response_id, fetched_at::DATE AS process_date, feed_name, record_count FROM counted_pages
