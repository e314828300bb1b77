-- Sales and units for each value of the online flag.
WITH flags AS (
    SELECT online_order_flag, round(sum(line_total), 2) AS total_sales, sum(order_qty)::BIGINT AS units_sold
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
    GROUP BY ALL
)
SELECT if(NOT online_order_flag, 'Reseller (B2B / Distribuidores)', 'Internet (B2C / Venta Directa)') AS channel,
       total_sales, units_sold
FROM flags
ORDER BY total_sales DESC, channel
