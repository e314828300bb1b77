-- Rows, distinct rows and distinct ids of each of the seventeen sources.
WITH loaded (source, id, whole_row) AS (
    SELECT 'sales_order_header', sales_order_id, t::VARCHAR FROM sales_order_header t
    UNION ALL SELECT 'sales_order_detail', sales_order_detail_id, t::VARCHAR FROM sales_order_detail t
    UNION ALL SELECT 'sales_customer', customer_id, t::VARCHAR FROM sales_customer t
    UNION ALL SELECT 'sales_territory', territory_id, t::VARCHAR FROM sales_territory t
    UNION ALL SELECT 'credit_card', credit_card_id, t::VARCHAR FROM credit_card t
    UNION ALL SELECT 'business_entity_address', business_entity_id, t::VARCHAR FROM business_entity_address t
    UNION ALL SELECT 'address', address_id, t::VARCHAR FROM address t
    UNION ALL SELECT 'product', product_id, t::VARCHAR FROM product t
    UNION ALL SELECT 'product_cost_history', product_id, t::VARCHAR FROM product_cost_history t
    UNION ALL SELECT 'product_list_price_history', product_id, t::VARCHAR FROM product_list_price_history t
    UNION ALL SELECT kind, business_entity_id, t::VARCHAR FROM business_entity t WHERE kind IN ('person', 'store')
    UNION ALL SELECT kind, code_id, t::VARCHAR FROM code_list t
    WHERE kind IN ('country_region', 'state_province', 'product_category', 'product_subcategory', 'product_model')
), sources AS (
    SELECT unnest([
        'sales_order_header', 'sales_order_detail', 'sales_customer', 'sales_territory', 'credit_card',
        'business_entity_address', 'address', 'product', 'product_cost_history',
        'product_list_price_history', 'person', 'store', 'country_region', 'state_province',
        'product_category', 'product_subcategory', 'product_model'
    ]) AS source
)
SELECT source, count(whole_row) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       count(DISTINCT id) AS distinct_ids
FROM sources LEFT JOIN loaded USING (source)
GROUP BY source
