WITH sold AS (SELECT product_id, (sum(line_total) * 1_000_000)::HUGEINT AS sales FROM sales_order_detail GROUP BY ALL)
SELECT product_id, round(sales * 100_000 // nullif(sum(sales) OVER (), 0) * 0.001, 2) AS pct_of_total FROM sold
