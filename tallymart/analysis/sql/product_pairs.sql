-- Pairs of products that share at least three orders.
WITH members AS (
    SELECT sales_order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.baskets AS a_orders, b.baskets AS b_orders
    FROM members a JOIN members b USING (sales_order_id)
    WHERE a.product_id < b.product_id
    GROUP BY ALL HAVING pair_orders >= 3
)
SELECT *, pair_orders::DOUBLE * (SELECT count(DISTINCT sales_order_id) FROM members) / (a_orders::DOUBLE * b_orders) AS lift
FROM pairs
