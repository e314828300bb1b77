SELECT sales_order_id, customer_id AS reseller_key, customer_id AS customer_key, territory_id AS sales_territory_key
FROM sales_order_header
