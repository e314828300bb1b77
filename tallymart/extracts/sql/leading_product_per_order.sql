SELECT sales_order_id, product_id, round(sum(line_total), 2) AS total_sales
FROM sales_order_detail GROUP BY sales_order_id, product_id
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY sum(line_total) DESC, product_id) = 1
