SELECT product_id, round(sum(line_total), 2) AS total_sales FROM sales_order_detail GROUP BY ALL
ORDER BY total_sales DESC, product_id
