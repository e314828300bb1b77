SELECT sales_order_detail_id, product_id, sub.name AS subcategory, parent.name AS category
FROM sales_order_detail JOIN product USING (product_id)
JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
JOIN code_list parent ON parent.kind = 'product_category' AND parent.code_id = sub.parent_id
