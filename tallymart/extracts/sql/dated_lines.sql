SELECT sales_order_detail_id, sales_order_id, order_date, customer_id, line_total
FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
