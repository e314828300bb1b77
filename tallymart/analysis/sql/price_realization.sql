-- Sales against the list price on the order date. Integer division keeps the share exact.
WITH priced AS (
    SELECT product_subcategory_id, year(order_date)::INT AS year, online_order_flag, line_total,
           order_qty * coalesce((
               SELECT arg_max(version.list_price, start_date) FROM product_list_price_history version
               WHERE version.product_id = item.product_id AND start_date <= order_date
           ), item.list_price) AS at_list_price
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN product item USING (product_id)
), totals AS (
    SELECT product_subcategory_id, year, online_order_flag, sum(at_list_price) AS listed, sum(line_total) AS sales
    FROM priced GROUP BY ALL
)
SELECT product_subcategory_id, year, online_order_flag, round(listed, 2) AS list_value, round(sales, 2) AS total_sales,
       round((sales * 100_000_000_000)::HUGEINT // nullif(listed * 1_000_000, 0)::HUGEINT * 0.001, 2) AS realization_pct
FROM totals
