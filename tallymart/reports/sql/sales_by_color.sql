-- Units, sales and share of all sales per color. Integer division keeps the share exact.
WITH colors AS (
    SELECT color, sum(order_qty)::BIGINT AS units_sold, sum(line_total) AS sales,
           (SELECT sum(line_total) FROM sales_order_detail) AS everything
    FROM sales_order_detail JOIN product USING (product_id)
    GROUP BY color
)
SELECT coalesce(color, 'Sin Color / N/A') AS color, units_sold, round(sales, 2) AS total_sales,
       round((sales * 100_000_000_000)::HUGEINT // nullif(everything * 1_000_000, 0)::HUGEINT * 0.001, 2) AS pct_of_total
FROM colors
ORDER BY total_sales DESC, color
