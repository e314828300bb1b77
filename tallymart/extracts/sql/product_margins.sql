WITH totals AS (
    SELECT item.product_id, sum(line_total) AS sales,
           sum(line_total - order_qty * coalesce(version.standard_cost, item.standard_cost)) AS profit
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN product item USING (product_id)
    LEFT JOIN product_cost_history version ON version.product_id = item.product_id
        AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
    GROUP BY ALL
)
SELECT product_id,
       round((profit * 100_000_000_000)::HUGEINT // nullif(sales * 1_000_000, 0)::HUGEINT * 0.001, 2) AS margin_pct
FROM totals
