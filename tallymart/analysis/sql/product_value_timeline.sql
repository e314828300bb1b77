-- One period per product and start in either history, with the latest cost and price.
WITH starts AS (
    SELECT product_id, start_date AS valid_from FROM product_cost_history WHERE start_date IS NOT NULL
    UNION
    SELECT product_id, start_date FROM product_list_price_history WHERE start_date IS NOT NULL
)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       (SELECT arg_max(standard_cost, start_date) FROM product_cost_history version
        WHERE version.product_id = starts.product_id AND start_date <= valid_from) AS standard_cost,
       (SELECT arg_max(list_price, start_date) FROM product_list_price_history version
        WHERE version.product_id = starts.product_id AND start_date <= valid_from) AS list_price
FROM starts
