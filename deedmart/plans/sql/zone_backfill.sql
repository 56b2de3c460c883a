WITH pulls AS (
    SELECT process_date, count(*) FILTER (record_count IS NULL) AS skipped_objects
    FROM chunks
    WHERE zone = 'Working_Zone' AND dataset = 'sales'
    GROUP BY ALL
),
verdicts AS (
    SELECT process_date, skipped_objects, count(parcel) AS fact_rows, sum(sale_amt) AS amount_sum,
        count(parcel) FILTER (sales_history_key IS NULL) AS null_keys,
        count(*) FILTER (sale_amt < 0) AS negative_amounts, null_keys + negative_amounts = 0 AS published
    FROM pulls LEFT JOIN working_sales USING (process_date)
    GROUP BY process_date, skipped_objects
)
SELECT *, max(process_date) FILTER (published) OVER (ORDER BY process_date) AS serving_date FROM verdicts
