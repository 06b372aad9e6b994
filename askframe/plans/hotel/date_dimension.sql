WITH used AS (
    SELECT try_strptime(key::VARCHAR, '%Y%m%d') AS day
    FROM (SELECT unnest([check_in_date_key, check_out_date_key, booking_date_key]) AS key FROM reservations)
    WHERE key BETWEEN 19000101 AND 21001231
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS d FROM used
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, monthname(d) AS month_name, last_day(d) AS month_end,
       (dayofweek(d) + 1)::INT AS day_of_week,
       strftime(d, '%W')::INT + (isodow(date_trunc('year', d)) <> 1)::INT AS week_of_year,
       isodow(d) >= 5 AS is_weekend, strftime(d, '%m%d') IN ('0101', '0704', '1225') AS is_holiday
FROM days
