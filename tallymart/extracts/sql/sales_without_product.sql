SELECT product_id, round(sum(sum(line_total)) OVER () - sum(line_total), 2) AS remaining_sales
FROM sales_order_detail GROUP BY product_id
