-- Least-squares fit of log quantity to the log of the price share paid.
WITH points AS (
    SELECT product_subcategory_id, online_order_flag, ln(1 - unit_price_discount) AS x, ln(order_qty) AS y
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN product USING (product_id)
    WHERE order_qty > 0 AND unit_price_discount >= 0 AND unit_price_discount < 1
)
SELECT product_subcategory_id, online_order_flag, count(*) AS line_count,
       covar_pop(x, y) / var_pop(x) AS elasticity, avg(y) - elasticity * avg(x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN corr(x, y) ** 2 END AS r_squared
FROM points
GROUP BY product_subcategory_id, online_order_flag
HAVING count(*) >= 30 AND count(DISTINCT x) >= 2
