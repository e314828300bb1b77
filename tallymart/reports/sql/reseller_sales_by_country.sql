-- Store sales by country, counted once for each address of the store.
WITH places AS (
    SELECT business_entity_id AS store_id, land.name AS country
    FROM business_entity_address
    JOIN address USING (address_id)
    JOIN code_list state ON state.kind = 'state_province' AND state.code_id = state_province_id
    JOIN code_list land ON land.kind = 'country_region' AND land.country_region_code = state.country_region_code
    WHERE business_entity_id IN (SELECT business_entity_id FROM business_entity WHERE kind = 'store')
)
SELECT country, round(sum(line_total), 2) AS total_sales, sum(order_qty)::BIGINT AS units_sold
FROM sales_order_detail
JOIN sales_order_header USING (sales_order_id)
JOIN sales_customer USING (customer_id)
JOIN places USING (store_id)
GROUP BY ALL
ORDER BY total_sales DESC, country
