-- Each line whose header, product, customer and territory exist, at the product's current cost.
SELECT sales_order_detail_id AS sales_order_line_key, customer_id AS reseller_key, customer_id AS customer_key,
       product_id AS product_key,
       strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       strftime(due_date, '%Y%m%d')::INT AS due_date_key,
       strftime(ship_date, '%Y%m%d')::INT AS ship_date_key,
       territory_id AS sales_territory_key, order_qty AS order_quantity, unit_price, line_total AS extended_amount,
       unit_price_discount AS unit_price_discount_pct, standard_cost AS product_standard_cost,
       (standard_cost * order_qty)::DECIMAL(38, 4) AS total_product_cost, line_total AS sales_amount
FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN product USING (product_id)
WHERE customer_id IN (SELECT customer_id FROM sales_customer)
  AND territory_id IN (SELECT territory_id FROM sales_territory)
