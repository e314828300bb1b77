-- The category with the highest sales.
SELECT parent.name AS category, round(sum(line_total), 2) AS total_sales, sum(order_qty)::BIGINT AS units_sold
FROM sales_order_detail
JOIN product USING (product_id)
JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
JOIN code_list parent ON parent.kind = 'product_category' AND parent.code_id = sub.parent_id
GROUP BY ALL
ORDER BY total_sales DESC, category
LIMIT 1
