-- Product versions numbered through those before 2024 and then on through the rest.
WITH versions AS (
    SELECT product_id, start_date AS version_start, product_number AS sku, item.name AS product,
           coalesce(version.standard_cost, item.standard_cost) AS standard_cost, sub.name AS subcategory,
           if(start_date >= TIMESTAMP '2024-01-01', 2, 1) AS load_number
    FROM product item
    JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
    LEFT JOIN product_cost_history version USING (product_id)
)
SELECT 209 + row_number() OVER (
           ORDER BY load_number, product_id, coalesce(version_start, TIMESTAMP '1900-01-01'), version_start NULLS FIRST
       ) AS product_key, *
FROM versions
