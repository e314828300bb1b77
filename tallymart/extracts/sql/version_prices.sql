SELECT item.product_id, version.start_date AS version_start, price.list_price AS version_price
FROM product item LEFT JOIN product_cost_history version USING (product_id)
LEFT JOIN product_list_price_history price ON price.product_id = item.product_id
    AND price.start_date IS NOT DISTINCT FROM version.start_date
WHERE product_subcategory_id IN (SELECT code_id FROM code_list WHERE kind = 'product_subcategory')
