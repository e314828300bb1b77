-- The ten stores with the highest sales.
SELECT store_id AS reseller_id, name AS reseller, round(sum(line_total), 2) AS total_sales,
       sum(order_qty)::BIGINT AS units_sold
FROM sales_order_detail
JOIN sales_order_header USING (sales_order_id)
JOIN sales_customer USING (customer_id)
JOIN business_entity ON kind = 'store' AND business_entity_id = store_id
GROUP BY ALL
ORDER BY total_sales DESC, reseller_id
LIMIT 10
