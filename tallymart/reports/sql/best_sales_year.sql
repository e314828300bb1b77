-- The year with the highest rounded sales.
SELECT year(order_date)::INT AS year, round(sum(line_total), 2) AS total_sales
FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
GROUP BY ALL
ORDER BY total_sales DESC, year
LIMIT 1
