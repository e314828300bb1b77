SELECT sales_order_id, round(sum(line_total), 2) AS total_sales, count(*) AS line_count
FROM sales_order_detail GROUP BY ALL
ORDER BY total_sales DESC, sales_order_id LIMIT 10
