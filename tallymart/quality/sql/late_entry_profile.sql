-- Sales by order month and months until entry. Integer division keeps the share exact.
WITH entries AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           greatest(date_diff('month', order_date, line.modified_date), 0)::INT AS months_late,
           count(*) AS line_count, (sum(line_total) * 1_000_000)::HUGEINT AS millionths
    FROM sales_order_detail line JOIN sales_order_header USING (sales_order_id)
    GROUP BY ALL
)
SELECT order_month, months_late, line_count, round(millionths * 0.000001, 2) AS total_sales,
       round(sum(millionths) OVER (whole_month ORDER BY months_late) * 100_000
             // nullif(sum(millionths) OVER whole_month, 0) * 0.001, 2) AS entered_pct
FROM entries
WINDOW whole_month AS (PARTITION BY order_month)
