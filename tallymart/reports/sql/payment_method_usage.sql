-- Orders per card type.
SELECT coalesce(card_type, 'Sin tarjeta / Otro método') AS payment_method, count(*) AS transaction_count
FROM sales_order_header LEFT JOIN credit_card USING (credit_card_id)
GROUP BY card_type
ORDER BY transaction_count DESC, payment_method
