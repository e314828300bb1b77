-- Quarantined rows per line and reason.
WITH checked AS (
    SELECT sales_order_detail_id, CASE
        WHEN row_number() OVER (PARTITION BY sales_order_detail_id) > 1 THEN 'repeat'
        WHEN sales_order_id NOT IN (SELECT sales_order_id FROM sales_order_header) THEN 'no_order'
        WHEN product_id NOT IN (SELECT product_id FROM product) THEN 'no_product'
        WHEN order_qty <= 0 THEN 'bad_quantity'
        WHEN unit_price < 0 THEN 'bad_price'
        WHEN unit_price_discount NOT BETWEEN 0 AND 1 THEN 'bad_discount'
        WHEN abs(line_total - order_qty * unit_price * (1 - unit_price_discount)) > 0.01 THEN 'bad_total'
    END AS reason
    FROM sales_order_detail
)
SELECT sales_order_detail_id, reason, count(*) AS row_count
FROM checked WHERE reason IS NOT NULL
GROUP BY ALL
