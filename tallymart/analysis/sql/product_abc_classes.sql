-- Products with positive sales by cumulative share. Integer division keeps the share exact.
WITH sold AS (
    SELECT product_id, sum(line_total) AS sales
    FROM sales_order_detail JOIN product USING (product_id)
    GROUP BY ALL HAVING sales > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sales) OVER best_first AS so_far,
           sum(sales) OVER () AS total
    FROM sold
    WINDOW best_first AS (ORDER BY sales DESC, product_id)
)
SELECT product_id, sales_rank, round(sales, 2) AS total_sales,
       round((so_far * 100_000_000_000)::HUGEINT // (total * 1_000_000)::HUGEINT * 0.001, 2) AS cumulative_pct,
       CASE WHEN so_far - sales < total * 0.80 THEN 'A' WHEN so_far - sales < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
