-- The lines of the sales fact under the keys of the product, customer and reseller dimensions.
WITH keys AS (
    SELECT product_id, coalesce(start_date, TIMESTAMP '1900-01-01') AS starts,
           209 + row_number() OVER (ORDER BY product_id, starts, start_date NULLS FIRST) AS product_key
    FROM product LEFT JOIN product_cost_history USING (product_id)
    WHERE product_subcategory_id IN (SELECT code_id FROM code_list WHERE kind = 'product_subcategory')
)
SELECT sales_order_detail_id AS sales_order_line_key,
       coalesce(
           (SELECT max(k.product_key) FROM keys k WHERE k.product_id = line.product_id AND starts <= order_date),
           (SELECT min(k.product_key) FROM keys k WHERE k.product_id = line.product_id)
       ) AS product_key,
       CASE WHEN person.kind IS NOT NULL THEN 'AW' || right(repeat('0', 8) || customer_id::VARCHAR, 8) END AS customer_id,
       store.business_entity_id AS reseller_key, territory_id AS sales_territory_key,
       strftime(order_date, '%Y%m%d')::INT AS order_date_key, order_qty AS order_quantity, line_total AS sales_amount
FROM sales_order_detail line
JOIN sales_order_header USING (sales_order_id)
JOIN product USING (product_id)
JOIN sales_customer USING (customer_id)
JOIN sales_territory USING (territory_id)
LEFT JOIN business_entity person ON person.kind = 'person' AND person.business_entity_id = person_id
LEFT JOIN business_entity store ON store.kind = 'store' AND store.business_entity_id = store_id
