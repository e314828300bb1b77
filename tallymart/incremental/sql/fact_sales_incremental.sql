-- Each distinct line of the fact, with the year by which it and its header had both been entered.
SELECT DISTINCT sales_order_detail_id AS sales_order_line_key, customer_id AS customer_key,
       product_id AS product_key, territory_id AS sales_territory_key,
       strftime(order_date, '%Y%m%d')::INT AS order_date_key, order_qty AS order_quantity, line_total AS sales_amount,
       (standard_cost * order_qty)::DECIMAL(38, 4) AS total_product_cost,
       year(greatest(line.modified_date, head.modified_date))::INT AS loaded_year
FROM sales_order_detail line
JOIN sales_order_header head USING (sales_order_id)
JOIN product USING (product_id)
JOIN sales_customer USING (customer_id)
JOIN sales_territory USING (territory_id)
