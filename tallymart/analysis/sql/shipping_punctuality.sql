-- Unshipped and late orders and the days to ship, per territory and month.
WITH months AS (
    SELECT territory_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
           count(ship_date) AS shipped, count(*) FILTER (ship_date::DATE > due_date::DATE) AS late_count,
           list_sort(list((ship_date::DATE - order_date::DATE)::INT), 'ASC', 'NULLS LAST') AS waits
    FROM sales_order_header GROUP BY ALL
)
SELECT territory_id, order_month, order_count, order_count - shipped AS unshipped_count, late_count,
       waits[(shipped * 50 + 99) // 100] AS median_days, waits[(shipped * 95 + 99) // 100] AS p95_days
FROM months
