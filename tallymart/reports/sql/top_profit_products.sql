-- The ten products with the highest profit at dated cost. Integer division keeps the margin exact.
WITH totals AS (
    SELECT name, product_number, sum(order_qty)::BIGINT AS units_sold, sum(line_total) AS sales,
           sum(line_total - order_qty * coalesce(version.standard_cost, item.standard_cost)) AS profit
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    JOIN product item USING (product_id)
    LEFT JOIN product_cost_history version ON version.product_id = item.product_id
        AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
    GROUP BY ALL
)
SELECT name AS product, product_number AS sku, units_sold, round(sales, 2) AS total_sales,
       round(sales - profit, 2) AS total_cost, round(profit, 2) AS net_profit,
       round((profit * 100_000_000_000)::HUGEINT // nullif(sales * 1_000_000, 0)::HUGEINT * 0.001, 2) AS margin_pct
FROM totals
ORDER BY net_profit DESC, name, sku
LIMIT 10
