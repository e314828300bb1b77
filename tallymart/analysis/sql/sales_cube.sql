-- Sales, units and distinct orders for every subset of four dimensions.
WITH lines AS (
    SELECT year(order_date)::INT AS year, territory_group, parent.name AS category, online_order_flag,
           sales_order_id, line_total, order_qty
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    LEFT JOIN sales_territory USING (territory_id)
    LEFT JOIN product USING (product_id)
    LEFT JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
    LEFT JOIN code_list parent ON parent.kind = 'product_category' AND parent.code_id = sub.parent_id
)
SELECT grouping(year, territory_group, category, online_order_flag)::INT AS rolled_up,
       year, territory_group, category, online_order_flag, round(sum(line_total), 2) AS total_sales,
       sum(order_qty)::BIGINT AS units_sold, count(DISTINCT sales_order_id) AS order_count
FROM lines
GROUP BY CUBE (year, territory_group, category, online_order_flag)
HAVING count(*) > 0
