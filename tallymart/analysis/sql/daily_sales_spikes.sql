-- Days with more than three times the territory's mean of the 28 days before.
WITH days AS (
    SELECT territory_id, order_date::DATE AS order_day, sum(line_total) AS sales
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
    GROUP BY ALL
), compared AS (
    SELECT territory_id, today.order_day, today.sales, min(earlier.order_day) AS first_day,
           sum(earlier.sales) FILTER (today.order_day - earlier.order_day BETWEEN 1 AND 28) AS recent
    FROM days today JOIN days earlier USING (territory_id)
    GROUP BY ALL
)
SELECT territory_id, order_day, round(sales, 2) AS total_sales,
       round((recent * 1_000_000)::HUGEINT // 28 * 0.000001, 2) AS baseline
FROM compared
WHERE order_day - first_day >= 28 AND recent > 0 AND sales * 28 > recent * 3
