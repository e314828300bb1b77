-- Accounts whose code is also another account's.
SELECT 'AW' || right(repeat('0', 8) || customer_id::VARCHAR, 8) AS account_code, customer_id,
       count(*) OVER (PARTITION BY account_code) AS account_count
FROM sales_customer
QUALIFY account_count > 1
