SELECT *, TIMESTAMP '2024-07-01' BETWEEN start_date AND coalesce(end_date, TIMESTAMP 'infinity') AS in_force
FROM product_cost_history
