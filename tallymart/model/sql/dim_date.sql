-- Every day from the earliest to the latest order, due or ship date.
WITH used AS (
    SELECT unnest([order_date, due_date, ship_date])::DATE AS day FROM sales_order_header
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM used
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date, year(day)::INT AS year,
       quarter(day)::INT AS quarter, month(day)::INT AS month, monthname(day) AS month_name,
       isodow(day)::INT AS weekday
FROM days
