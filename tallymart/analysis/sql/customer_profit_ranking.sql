-- Customers ranked by rounded profit at dated cost.
WITH customers AS (
    SELECT customer_id, round(sum(line_total), 2) AS total_sales,
           round(sum(line_total - order_qty * coalesce(version.standard_cost, item.standard_cost)), 2) AS net_profit
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    JOIN product item USING (product_id)
    LEFT JOIN product_cost_history version ON version.product_id = item.product_id
        AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY net_profit DESC) AS profit_rank FROM customers
