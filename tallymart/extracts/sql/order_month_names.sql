SELECT sales_order_id, monthname(order_date) AS month_name FROM sales_order_header
