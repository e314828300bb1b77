-- Sales, profit and margin per category at dated cost. Integer division keeps the margin exact.
WITH totals AS (
    SELECT parent.name AS category, sum(line_total) AS sales,
           sum(line_total - order_qty * coalesce(version.standard_cost, item.standard_cost)) AS profit
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    JOIN product item USING (product_id)
    JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
    JOIN code_list parent ON parent.kind = 'product_category' AND parent.code_id = sub.parent_id
    LEFT JOIN product_cost_history version ON version.product_id = item.product_id
        AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
    GROUP BY ALL
)
SELECT category, round(sales, 2) AS total_sales, round(profit, 2) AS net_profit,
       round((profit * 100_000_000_000)::HUGEINT // nullif(sales * 1_000_000, 0)::HUGEINT * 0.001, 2) AS margin_pct
FROM totals
ORDER BY margin_pct DESC NULLS LAST, category
