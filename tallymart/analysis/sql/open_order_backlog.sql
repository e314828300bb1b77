-- Open and overdue orders of each territory on each day.
WITH orders AS (
    SELECT sales_order_id, territory_id, order_date::DATE AS ordered, due_date::DATE AS due,
           coalesce(ship_date::DATE, DATE 'infinity') AS shipped, coalesce(sum(line_total), 0) AS value
    FROM sales_order_header LEFT JOIN sales_order_detail USING (sales_order_id)
    GROUP BY ALL
), calendar AS (
    SELECT territory_id,
           unnest((SELECT generate_series(min(ordered), max(ordered), INTERVAL 1 DAY) FROM orders))::DATE AS snapshot_date
    FROM sales_territory
)
SELECT calendar.territory_id, snapshot_date, count(sales_order_id) AS open_orders,
       count(*) FILTER (snapshot_date > due) AS overdue_orders, coalesce(sum(value), 0) AS open_value
FROM calendar
LEFT JOIN orders ON orders.territory_id = calendar.territory_id AND snapshot_date >= ordered AND snapshot_date < shipped
GROUP BY ALL
