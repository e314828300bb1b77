-- Accounts, orders, sales, range and leading product of every store.
WITH activity AS (
    SELECT business_entity_id AS reseller_id, name AS reseller, customer_id, sales_order_id, order_date,
           product_id, line_total
    FROM business_entity
    LEFT JOIN sales_customer ON store_id = business_entity_id
    LEFT JOIN sales_order_header USING (customer_id)
    LEFT JOIN sales_order_detail USING (sales_order_id)
    WHERE kind = 'store'
), leaders AS (
    SELECT reseller_id, product_id AS top_product_id
    FROM activity WHERE product_id IS NOT NULL
    GROUP BY reseller_id, product_id
    QUALIFY row_number() OVER (PARTITION BY reseller_id ORDER BY sum(line_total) DESC, product_id) = 1
)
SELECT reseller_id, reseller, count(DISTINCT customer_id) AS account_count,
       count(DISTINCT sales_order_id) AS order_count, max(order_date) AS last_order_date,
       round(coalesce(sum(line_total), 0), 2) AS total_sales, count(DISTINCT product_id) AS product_count,
       top_product_id
FROM activity LEFT JOIN leaders USING (reseller_id)
GROUP BY ALL
