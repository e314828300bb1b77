-- Margin at dated cost by discount band and channel. Integer division keeps the margin exact.
WITH lines AS (
    SELECT CASE
               WHEN unit_price_discount = 0 THEN 'none'
               WHEN unit_price_discount > 0 AND unit_price_discount <= 0.1 THEN 'low'
               WHEN unit_price_discount > 0.1 AND unit_price_discount <= 1 THEN 'high'
               ELSE 'invalid'
           END AS discount_band,
           online_order_flag, line_total,
           line_total - order_qty * coalesce(version.standard_cost, item.standard_cost) AS line_profit
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    JOIN product item USING (product_id)
    LEFT JOIN product_cost_history version ON version.product_id = item.product_id
        AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
), totals AS (
    SELECT discount_band, online_order_flag, count(*) AS line_count, count(*) FILTER (line_profit < 0) AS loss_lines,
           sum(line_total) AS sales, sum(line_profit) AS profit
    FROM lines GROUP BY ALL
)
SELECT discount_band, online_order_flag, line_count, loss_lines, round(sales, 2) AS total_sales,
       round(profit, 2) AS net_profit,
       round((profit * 100_000_000_000)::HUGEINT // nullif(sales * 1_000_000, 0)::HUGEINT * 0.001, 2) AS margin_pct
FROM totals
