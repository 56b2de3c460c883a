SELECT sale_year // 10 * 10 AS sale_decade, month(sale_day)::INT AS month_nbr, count(*) AS sale_count,
    count(*) FILTER (isodow(sale_day) = 1) AS mon_count, count(*) FILTER (isodow(sale_day) = 2) AS tue_count,
    count(*) FILTER (isodow(sale_day) = 3) AS wed_count, count(*) FILTER (isodow(sale_day) = 4) AS thu_count,
    count(*) FILTER (isodow(sale_day) = 5) AS fri_count, count(*) FILTER (isodow(sale_day) = 6) AS sat_count,
    count(*) FILTER (isodow(sale_day) = 7) AS sun_count,
    12 * count(*) / sum(count(*)) OVER (PARTITION BY sale_decade) AS seasonal_index
FROM sales
GROUP BY sale_decade, month_nbr
