SELECT DISTINCT ON (year) year(order_date)::INT AS year, month(order_date)::INT AS month,
       sum(line_total) AS total_sales, 1 AS place
FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
GROUP BY year, month
ORDER BY year, total_sales DESC, month
