SELECT product_id, start_date AS version_start, coalesce(version.standard_cost, item.standard_cost) AS standard_cost
FROM product item LEFT JOIN product_cost_history version USING (product_id)
WHERE product_subcategory_id IN (SELECT code_id FROM code_list WHERE kind = 'product_subcategory')
