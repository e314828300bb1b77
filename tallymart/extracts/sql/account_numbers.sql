SELECT customer_id, customer_id::VARCHAR AS account_number FROM sales_customer
