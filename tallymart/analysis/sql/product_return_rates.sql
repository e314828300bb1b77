-- Ordered and returned units of products with a return. Integer division keeps the rate exact.
SELECT product_id, coalesce(sum(order_qty) FILTER (order_qty > 0), 0)::BIGINT AS units_ordered,
       sum(-order_qty) FILTER (order_qty < 0)::BIGINT AS units_returned,
       round(sum(-line_total) FILTER (order_qty < 0), 2) AS refunded,
       round(units_returned::HUGEINT * 100_000 // nullif(units_ordered, 0) * 0.001, 2) AS return_pct
FROM sales_order_detail JOIN product USING (product_id)
GROUP BY product_id HAVING units_returned > 0
