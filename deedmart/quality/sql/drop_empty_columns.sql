SELECT column_name, non_null_count, non_null_count > 0 AS kept
FROM (SELECT count(COLUMNS(*)) FROM sales_history) UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
