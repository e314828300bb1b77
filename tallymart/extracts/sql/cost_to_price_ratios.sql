SELECT product_id, nullif(list_price, 0) AS price,
       round((standard_cost * 10_000_000)::HUGEINT // (price * 10_000)::HUGEINT * 0.001, 2) AS ratio
FROM product
