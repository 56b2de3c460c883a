SELECT strftime(day, '%Y%m%d')::INT AS sale_date_key, day::DATE AS sale_date, year(day)::INT AS cal_year,
    month(day)::INT AS cal_month, day(day)::INT AS cal_day, (isodow(day) - 1)::INT AS cal_weekday,
    quarter(day)::INT AS cal_quarter
FROM (
    SELECT unnest(generate_series(
        DATE '1980-01-01', make_date(greatest(max(year(sale_day)), 1980), 12, 31), INTERVAL 1 DAY
    )) AS day
    FROM raw_sales
)
