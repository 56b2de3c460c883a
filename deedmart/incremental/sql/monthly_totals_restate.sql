WITH both_states AS (
    SELECT false AS is_new, sale_day, sale_amt FROM sales
    UNION ALL SELECT true, sale_day, sale_amt FROM sales ANTI JOIN latest_sale_deliveries USING (sales_history_key)
    UNION ALL SELECT true, sale_day, sale_amt FROM latest_sale_deliveries
)
SELECT date_trunc('month', sale_day)::DATE AS sale_month,
    count(*) FILTER (NOT is_new) AS old_count, coalesce(sum(sale_amt) FILTER (NOT is_new), 0) AS old_amount,
    count(*) FILTER (is_new) AS new_count, coalesce(sum(sale_amt) FILTER (is_new), 0) AS new_amount,
    old_count != new_count OR old_amount != new_amount AS restated
FROM both_states
GROUP BY sale_month
