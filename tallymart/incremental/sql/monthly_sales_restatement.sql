-- Monthly sales from the lines entered before July 2024, and from all lines.
SELECT date_trunc('month', order_date)::DATE AS order_month, territory_id,
       sum(line_total) FILTER (line.modified_date < TIMESTAMP '2024-07-01') AS sales_before,
       sum(line_total) AS total_sales,
       count(*) FILTER (line.modified_date >= TIMESTAMP '2024-07-01') AS added_lines
FROM sales_order_detail line JOIN sales_order_header USING (sales_order_id)
GROUP BY ALL
