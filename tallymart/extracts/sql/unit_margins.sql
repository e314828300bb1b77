SELECT product_id, (list_price - standard_cost)::DECIMAL(38, 4) AS unit_profit,
       round((unit_profit * 1_000_000_000)::HUGEINT // nullif(list_price * 10_000, 0)::HUGEINT * 0.001, 2) AS margin_pct
FROM product
