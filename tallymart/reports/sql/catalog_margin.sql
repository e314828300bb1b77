-- Mean price, cost and margin per subcategory. Sums are in ten-thousandths, to divide exactly.
WITH totals AS (
    SELECT parent.name AS category, sub.name AS subcategory, count(*) AS products,
           (sum(list_price) * 10_000)::HUGEINT AS price, (sum(standard_cost) * 10_000)::HUGEINT AS cost
    FROM product
    JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
    JOIN code_list parent ON parent.kind = 'product_category' AND parent.code_id = sub.parent_id
    GROUP BY ALL
)
SELECT category, subcategory,
       round(price // products * 0.0001, 2) AS avg_list_price,
       round(cost // products * 0.0001, 2) AS avg_standard_cost,
       round((price - cost) // products * 0.0001, 2) AS avg_unit_profit,
       round((price - cost) * 100_000 // nullif(price, 0) * 0.001, 2) AS avg_margin_pct
FROM totals
ORDER BY avg_margin_pct DESC NULLS LAST, category, subcategory
