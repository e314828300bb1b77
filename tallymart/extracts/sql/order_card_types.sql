SELECT sales_order_id, credit_card_id, card_type FROM sales_order_header LEFT JOIN credit_card USING (credit_card_id)
