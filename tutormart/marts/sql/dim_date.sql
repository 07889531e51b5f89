SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date_day, day(d)::INT AS day_of_month,
    strftime(d, '%a') AS day_of_week_name_short, weekofyear(d)::INT AS week_of_year,
    date_trunc('week', d)::DATE AS week_start_date, month(d)::INT AS month_of_year,
    strftime(d, '%b') AS month_name_short, date_trunc('month', d)::DATE AS month_start_date,
    last_day(d) AS month_end_date, quarter(d)::INT AS quarter_of_year, year(d)::INT AS year_number
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (d)
