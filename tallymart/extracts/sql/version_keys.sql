SELECT product_id, start_date AS version_start, 209 + row_number() OVER (
           ORDER BY product_id, coalesce(start_date, TIMESTAMP '1900-01-01'), start_date NULLS FIRST
       ) AS product_key
FROM product LEFT JOIN product_cost_history USING (product_id)
WHERE product_subcategory_id IN (SELECT code_id FROM code_list WHERE kind = 'product_subcategory')
