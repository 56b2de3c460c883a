WITH counted AS (
    SELECT *, if(dataset = 'property' AND reason IS NULL, (
        SELECT greatest(count(*) - 1, 0)
        FROM property_classes AS class
        WHERE class.property_class_type_dsc = coalesce(fates.property_class_type_dsc, 'Not Applicable')
    ), 0) AS extra
    FROM fates
)
SELECT dataset, count(feed_pos) AS raw_rows, count(date_fault) AS filtered_rows,
    count(*) FILTER (reason = 'repeat') AS repeat_rows, count(*) FILTER (reason = 'bad_code') AS bad_code_rows,
    coalesce(sum(extra), 0)::BIGINT AS added_rows, count(feed_pos) - count(reason) + added_rows AS loaded_rows,
    sum(sale_amt) AS raw_amount, sum(sale_amt) FILTER (reason IS NULL) AS loaded_amount
FROM (VALUES ('sales'), ('dwellings_interior'), ('property')) AS feeds (dataset) LEFT JOIN counted USING (dataset)
GROUP BY dataset
