-- Recency, frequency and spend of each customer, scored by the fifths who do strictly worse.
WITH customers AS (
    SELECT customer_id,
           ((SELECT max(order_date)::DATE FROM sales_order_header) - max(order_date)::DATE)::INT AS recency_days,
           count(DISTINCT sales_order_id) AS order_count, round(coalesce(sum(line_total), 0), 2) AS total_sales
    FROM sales_order_header LEFT JOIN sales_order_detail USING (sales_order_id)
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM customers
