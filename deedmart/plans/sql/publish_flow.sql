WITH outcome AS (
    SELECT (SELECT count(*) FROM star_rows) AS written,
        count(*) FILTER (sales_history_key IS NULL) + count(*) FILTER (sale_amt < 0) AS failures
    FROM fact_sales
)
SELECT 1 AS task_order, 'load' AS task, 'success' AS state, written AS rows_written, NULL::BIGINT AS failures
FROM outcome
UNION ALL SELECT 2, 'models', 'success', written, NULL FROM outcome
UNION ALL SELECT 3, 'tests', if(failures = 0, 'success', 'failed'), NULL, failures FROM outcome
UNION ALL SELECT 4, 'copy', if(failures = 0, 'success', 'upstream_failed'), if(failures = 0, written, NULL), NULL
FROM outcome
