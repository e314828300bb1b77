-- Each product's yearly change in sales by cause. Integer division keeps the volume effect exact.
WITH years AS (
    SELECT product_id, year(order_date)::INT AS year, sum(order_qty) AS units, sum(line_total) AS sales
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
    GROUP BY ALL HAVING units > 0
)
SELECT later.product_id, later.year, round(later.sales - earlier.sales, 2) AS sales_change,
       round((later.units - earlier.units) * (earlier.sales * 1_000_000)::HUGEINT // earlier.units * 0.000001, 2) AS volume_effect,
       sales_change - volume_effect AS price_effect
FROM years later JOIN years earlier ON earlier.product_id = later.product_id AND earlier.year = later.year - 1
