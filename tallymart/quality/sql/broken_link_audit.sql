-- Null and dangling values of each linking column. The first branch gives every link its row.
WITH checked (link, value, found, is_row) AS (
    SELECT unnest([
        'sales_order_detail.sales_order_id', 'sales_order_detail.product_id', 'sales_order_header.customer_id',
        'sales_order_header.territory_id', 'sales_order_header.credit_card_id', 'sales_customer.person_id',
        'sales_customer.store_id', 'business_entity_address.business_entity_id',
        'business_entity_address.address_id', 'address.state_province_id', 'product.product_model_id',
        'product.product_subcategory_id', 'product_cost_history.product_id',
        'product_list_price_history.product_id', 'sales_territory.country_region_code'
    ]), NULL::VARCHAR, true, false
    UNION ALL SELECT 'sales_order_detail.sales_order_id', sales_order_id::VARCHAR,
        sales_order_id IN (SELECT sales_order_id FROM sales_order_header), true FROM sales_order_detail
    UNION ALL SELECT 'sales_order_detail.product_id', product_id::VARCHAR,
        product_id IN (SELECT product_id FROM product), true FROM sales_order_detail
    UNION ALL SELECT 'sales_order_header.customer_id', customer_id::VARCHAR,
        customer_id IN (SELECT customer_id FROM sales_customer), true FROM sales_order_header
    UNION ALL SELECT 'sales_order_header.territory_id', territory_id::VARCHAR,
        territory_id IN (SELECT territory_id FROM sales_territory), true FROM sales_order_header
    UNION ALL SELECT 'sales_order_header.credit_card_id', credit_card_id::VARCHAR,
        credit_card_id IN (SELECT credit_card_id FROM credit_card), true FROM sales_order_header
    UNION ALL SELECT 'sales_customer.person_id', person_id::VARCHAR,
        person_id IN (SELECT business_entity_id FROM business_entity WHERE kind = 'person'), true FROM sales_customer
    UNION ALL SELECT 'sales_customer.store_id', store_id::VARCHAR,
        store_id IN (SELECT business_entity_id FROM business_entity WHERE kind = 'store'), true FROM sales_customer
    UNION ALL SELECT 'business_entity_address.business_entity_id', business_entity_id::VARCHAR,
        business_entity_id IN (SELECT business_entity_id FROM business_entity), true FROM business_entity_address
    UNION ALL SELECT 'business_entity_address.address_id', address_id::VARCHAR,
        address_id IN (SELECT address_id FROM address), true FROM business_entity_address
    UNION ALL SELECT 'address.state_province_id', state_province_id::VARCHAR,
        state_province_id IN (SELECT code_id FROM code_list WHERE kind = 'state_province'), true FROM address
    UNION ALL SELECT 'product.product_model_id', product_model_id::VARCHAR,
        product_model_id IN (SELECT code_id FROM code_list WHERE kind = 'product_model'), true FROM product
    UNION ALL SELECT 'product.product_subcategory_id', product_subcategory_id::VARCHAR,
        product_subcategory_id IN (SELECT code_id FROM code_list WHERE kind = 'product_subcategory'), true FROM product
    UNION ALL SELECT 'product_cost_history.product_id', product_id::VARCHAR,
        product_id IN (SELECT product_id FROM product), true FROM product_cost_history
    UNION ALL SELECT 'product_list_price_history.product_id', product_id::VARCHAR,
        product_id IN (SELECT product_id FROM product), true FROM product_list_price_history
    UNION ALL SELECT 'sales_territory.country_region_code', country_region_code,
        country_region_code IN (SELECT country_region_code FROM code_list WHERE kind = 'country_region'), true
    FROM sales_territory
)
SELECT link, count(*) FILTER (is_row) AS row_count, count(*) FILTER (is_row AND value IS NULL) AS null_rows,
       count(value) FILTER (found IS NOT TRUE) AS broken_rows,
       count(DISTINCT value) FILTER (found IS NOT TRUE) AS broken_values
FROM checked
GROUP BY link
