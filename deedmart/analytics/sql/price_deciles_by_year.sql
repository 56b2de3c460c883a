WITH placed AS (
    SELECT sale_year, sale_amt, sum(sale_amt) OVER (PARTITION BY sale_year) AS year_total,
        10 * (row_number() OVER (PARTITION BY sale_year ORDER BY sale_amt) - 1)
            // count(*) OVER (PARTITION BY sale_year) + 1 AS decile
    FROM sales
    WHERE sale_amt > 0
)
SELECT sale_year, decile::INT AS decile, count(*) AS sale_count, min(sale_amt) AS min_amt, max(sale_amt) AS max_amt,
    sum(sale_amt) AS amount_sum, sum(sale_amt)::DOUBLE / min(year_total)::DOUBLE AS amount_share
FROM placed
GROUP BY ALL
