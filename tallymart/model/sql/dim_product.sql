-- Each product with a listed subcategory, once per cost version, under gap-free keys.
WITH versions AS (
    SELECT item.* REPLACE (coalesce(version.standard_cost, item.standard_cost) AS standard_cost),
           version.start_date, sub.name AS subcategory, sub.parent_id AS category_id
    FROM product item
    JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
    LEFT JOIN product_cost_history version ON version.product_id = item.product_id
), keyed AS (
    SELECT *, 209 + row_number() OVER (
        ORDER BY product_id, coalesce(start_date, TIMESTAMP '1900-01-01'), start_date NULLS FIRST
    ) AS product_key
    FROM versions
)
SELECT product_key, product_number AS sku, keyed.name AS product, standard_cost, color,
       coalesce((
           SELECT price.list_price FROM product_list_price_history price
           WHERE price.product_id = keyed.product_id AND price.start_date IS NOT DISTINCT FROM keyed.start_date
       ), keyed.list_price) AS list_price,
       (SELECT name FROM code_list WHERE kind = 'product_model' AND code_id = product_model_id) AS model,
       subcategory,
       (SELECT name FROM code_list WHERE kind = 'product_category' AND code_id = category_id) AS category
FROM keyed
