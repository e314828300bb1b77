SELECT customer_id, 'AW' || right(repeat('0', 8) || customer_id::VARCHAR, 8) AS account_code FROM sales_customer
