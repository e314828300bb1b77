SELECT sales_order_id, month(order_date)::INT AS month FROM sales_order_header
