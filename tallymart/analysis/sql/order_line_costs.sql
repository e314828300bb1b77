-- Each line once per cost version in force, or once at the current cost.
SELECT sales_order_detail_id, item.product_id, start_date AS version_start,
       coalesce(version.standard_cost, item.standard_cost) AS unit_cost, line_total,
       (line_total - unit_cost * order_qty)::DECIMAL(38, 6) AS line_profit
FROM sales_order_detail
JOIN sales_order_header USING (sales_order_id)
JOIN product item USING (product_id)
LEFT JOIN product_cost_history version ON version.product_id = item.product_id
    AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
