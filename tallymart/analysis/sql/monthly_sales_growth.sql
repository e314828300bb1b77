-- Monthly, year-to-date and year-earlier sales per territory. Integer division keeps growth exact.
WITH sold AS (
    SELECT territory_id, date_trunc('month', order_date)::DATE AS order_month, sum(line_total) AS sales
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN sales_territory USING (territory_id)
    GROUP BY ALL
), calendar AS (
    SELECT territory_id,
           unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM sold GROUP BY territory_id
), months AS (
    SELECT territory_id, order_month, coalesce(sales, 0) AS sales
    FROM calendar LEFT JOIN sold USING (territory_id, order_month)
), compared AS (
    SELECT *, sum(sales) OVER (PARTITION BY territory_id, year(order_month) ORDER BY order_month) AS so_far,
           lag(sales, 12) OVER (PARTITION BY territory_id ORDER BY order_month) AS earlier
    FROM months
)
SELECT territory_id, order_month, round(sales, 2) AS total_sales, round(so_far, 2) AS ytd_sales,
       round(earlier, 2) AS prior_year_sales,
       round(((sales - earlier) * 100_000_000_000)::HUGEINT // nullif(earlier * 1_000_000, 0)::HUGEINT * 0.001, 2) AS growth_pct
FROM compared
