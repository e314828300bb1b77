-- The ten products with the fewest units sold.
SELECT product_id, name AS product, sum(order_qty)::BIGINT AS units_sold, round(sum(line_total), 2) AS total_sales
FROM sales_order_detail JOIN product USING (product_id)
GROUP BY ALL
ORDER BY units_sold, total_sales, product_id
LIMIT 10
