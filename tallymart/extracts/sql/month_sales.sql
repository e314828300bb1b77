SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, sum(line_total) AS total_sales
FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) GROUP BY ALL
