SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS row_count,
    count(*) - count(sales_history_key) AS null_keys, count(*) FILTER (sale_amt < 0) AS negative_amounts,
    count(*) - count(*) FILTER (sale_day > DATE '1980-01-01') AS bad_dates, count(*) - count(parcel) AS bad_codes,
    null_keys + negative_amounts + bad_dates + bad_codes = 0 AS passed
FROM raw_sale_updates
GROUP BY window_start
