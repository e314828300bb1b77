-- The subcategory with the most units sold.
SELECT sub.name AS subcategory, parent.name AS category, sum(order_qty)::BIGINT AS units_sold,
       round(sum(line_total), 2) AS total_sales
FROM sales_order_detail
JOIN product USING (product_id)
JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
JOIN code_list parent ON parent.kind = 'product_category' AND parent.code_id = sub.parent_id
GROUP BY ALL
ORDER BY units_sold DESC, subcategory, category
LIMIT 1
