-- Active customers and sales by month of first order and months since.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM sales_order_header GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, round(coalesce(sum(line_total), 0), 2) AS total_sales
    FROM sales_order_header JOIN cohorts USING (customer_id) LEFT JOIN sales_order_detail USING (sales_order_id)
    GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers, cohort_size,
       round(active_customers::HUGEINT * 100_000 // cohort_size * 0.001, 2) AS retention_pct, total_sales
FROM activity JOIN sizes USING (cohort_month)
