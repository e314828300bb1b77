SELECT product_subcategory_id,
       round((sum(list_price) * 10_000)::HUGEINT // count(*) * 0.0001, 2) AS avg_list_price,
       round((sum(standard_cost) * 10_000)::HUGEINT // count(*) * 0.0001, 2) AS avg_standard_cost
FROM product GROUP BY ALL
