SELECT sales_order_id, year(order_date)::INT AS year FROM sales_order_header
