WITH holdings AS (
    SELECT sale_day, lead(sale_day) OVER (PARTITION BY property_key ORDER BY sale_day) AS resold_on
    FROM (SELECT DISTINCT property_key, sale_day FROM sales)
    WHERE property_key IS NOT NULL AND sale_day < DATE '2025-01-01'
),
durations AS (
    SELECT (year(sale_day) // 10 * 10)::INT AS purchase_decade,
        ((coalesce(resold_on, DATE '2025-01-01') - sale_day) // 365)::INT AS held_years,
        (sum(count(*)) OVER (PARTITION BY purchase_decade ORDER BY held_years DESC))::BIGINT AS at_risk,
        count(resold_on) AS resold, count(*) - count(resold_on) AS still_held
    FROM holdings
    GROUP BY purchase_decade, held_years
)
SELECT *, product(1 - resold / at_risk) OVER (PARTITION BY purchase_decade ORDER BY held_years) AS survival
FROM durations
