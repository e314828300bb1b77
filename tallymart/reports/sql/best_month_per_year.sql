-- Each year's month with the highest unrounded sales.
WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day, sum(line_total) AS sales
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
    GROUP BY ALL
)
SELECT year(first_day)::INT AS year, monthname(first(first_day ORDER BY sales DESC, first_day)) AS month_name,
       round(max(sales), 2) AS total_sales
FROM months
GROUP BY ALL
ORDER BY year DESC
