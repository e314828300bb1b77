-- Orders by online flag and by whether their customer has a store.
SELECT online_order_flag,
       CASE WHEN account.customer_id IS NULL THEN 'unknown' ELSE coalesce(kind, 'direct') END AS customer_kind,
       count(DISTINCT head.sales_order_id) AS order_count, count(DISTINCT head.customer_id) AS customer_count,
       round(coalesce(sum(line_total), 0), 2) AS total_sales
FROM sales_order_header head
LEFT JOIN sales_order_detail USING (sales_order_id)
LEFT JOIN sales_customer account ON account.customer_id = head.customer_id
LEFT JOIN business_entity ON kind = 'store' AND business_entity_id = store_id
GROUP BY ALL
