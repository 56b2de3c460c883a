WITH medians AS (
    SELECT property_zip_code, sale_year, count(*) AS sale_count,
        quantile_cont(sale_amt::DECIMAL(20, 3), 0.5)::DOUBLE AS median_amt
    FROM located_sales
    WHERE sale_amt > 0
    GROUP BY ALL
)
SELECT medians.*, medians.median_amt / earlier.median_amt AS growth_ratio
FROM medians
    LEFT JOIN medians AS earlier
        ON earlier.property_zip_code IS NOT DISTINCT FROM medians.property_zip_code
        AND earlier.sale_year = medians.sale_year - 1
