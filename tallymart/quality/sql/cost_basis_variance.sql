-- Current cost against dated cost per product and year.
WITH lines AS (
    SELECT product_id, year(order_date)::INT AS year, order_qty, item.standard_cost, versions, version_costs
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    JOIN product item USING (product_id),
    LATERAL (
        SELECT count(*) AS versions, sum(version.standard_cost) AS version_costs
        FROM product_cost_history version
        WHERE version.product_id = item.product_id
          AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
    )
)
SELECT product_id, year, count(*) AS line_count, count(*) FILTER (versions = 0) AS fallback_lines,
       count(*) FILTER (versions > 1) AS overlap_lines, sum(order_qty * standard_cost) AS current_cost,
       sum(order_qty * coalesce(version_costs, standard_cost)) AS dated_cost, current_cost - dated_cost AS variance
FROM lines
GROUP BY product_id, year
