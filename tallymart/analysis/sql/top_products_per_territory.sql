-- The five best products per territory and year. Integer division keeps the share exact.
WITH sold AS (
    SELECT territory_id, year(order_date)::INT AS year, product_id, sum(line_total) AS sales
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    JOIN sales_territory USING (territory_id)
    JOIN product USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (market ORDER BY sales DESC, product_id)::INT AS sales_rank,
           sum(sales) OVER market AS total
    FROM sold
    WINDOW market AS (PARTITION BY territory_id, year)
)
SELECT territory_id, year, sales_rank, product_id, round(sales, 2) AS total_sales,
       round((sales * 100_000_000_000)::HUGEINT // nullif(total * 1_000_000, 0)::HUGEINT * 0.001, 2) AS share_pct
FROM ranked
WHERE sales_rank <= 5
