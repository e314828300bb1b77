SELECT card_type, count(*) AS transaction_count
FROM sales_order_header LEFT JOIN credit_card USING (credit_card_id) GROUP BY ALL
