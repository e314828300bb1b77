-- Frequent sets of subcategories in online orders, grown one member at a time.
WITH RECURSIVE members AS (
    SELECT DISTINCT sales_order_id, product_subcategory_id AS item
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN product USING (product_id)
    JOIN code_list ON kind = 'product_subcategory' AND code_id = product_subcategory_id
    WHERE online_order_flag
), needed AS (
    SELECT greatest(5, (count(DISTINCT sales_order_id) + 999) // 1000) AS baskets FROM members
), held (sales_order_id, bundle, bundle_size, last_item) AS (
    SELECT sales_order_id, item::VARCHAR, 1, item FROM members
    UNION ALL
    SELECT sales_order_id, bundle || ',' || item::VARCHAR, bundle_size + 1, item
    FROM held JOIN members USING (sales_order_id)
    WHERE item > last_item
    QUALIFY count(*) OVER (PARTITION BY bundle, item) >= (SELECT baskets FROM needed)
)
SELECT bundle, bundle_size, count(*) AS order_count FROM held WHERE bundle_size >= 2 GROUP BY ALL
