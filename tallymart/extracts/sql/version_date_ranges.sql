SELECT product_id, coalesce(strftime(start_date, '%Y%m%d')::INT, 19000101) AS from_date_key,
       coalesce(strftime(end_date, '%Y%m%d')::INT, 99991231) AS to_date_key, standard_cost
FROM product_cost_history
