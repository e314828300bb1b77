-- Products without a sale since the start of 2024.
SELECT product_id, product_number AS sku, name AS product, max(order_date) AS last_order_date,
       coalesce(sum(order_qty), 0)::BIGINT AS units_sold,
       if(count(order_date) = 0, 'never_sold', 'dormant') AS status
FROM product
LEFT JOIN (FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)) USING (product_id)
GROUP BY product_id, product_number, name
HAVING count(*) FILTER (order_date >= TIMESTAMP '2024-01-01') = 0
