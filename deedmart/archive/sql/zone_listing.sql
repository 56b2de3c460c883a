SELECT if(is_regular, zone, NULL) AS zone, if(is_regular, process_date, NULL) AS process_date,
    if(is_regular, dataset, NULL) AS dataset, count(*) AS object_count,
    count(*) - count(record_count) AS unreadable_objects, coalesce(sum(record_count), 0)::BIGINT AS record_count,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, max(modified_at) AS last_modified
FROM (
    SELECT *,
        regexp_full_match(object_key, '(Landing|Working)_Zone(/[^/]+){3}') AND process_date IS NOT NULL AS is_regular
    FROM objects
)
GROUP BY 1, 2, 3
