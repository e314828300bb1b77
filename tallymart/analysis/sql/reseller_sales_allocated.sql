-- Each store's sales in whole cents, spread evenly over its countries.
WITH totals AS (
    SELECT business_entity_id, (round(sum(line_total), 2) * 100)::HUGEINT AS cents
    FROM sales_order_detail
    JOIN sales_order_header USING (sales_order_id)
    JOIN sales_customer USING (customer_id)
    JOIN business_entity ON kind = 'store' AND business_entity_id = store_id
    GROUP BY ALL
), places AS (
    SELECT DISTINCT business_entity_id, land.name AS country
    FROM business_entity_address
    JOIN address USING (address_id)
    JOIN code_list state ON state.kind = 'state_province' AND state.code_id = state_province_id
    JOIN code_list land ON land.kind = 'country_region' AND land.country_region_code = state.country_region_code
)
SELECT business_entity_id AS reseller_id, country,
       (cents // count(*) OVER store
        + if(row_number() OVER (store ORDER BY country) = 1, cents % count(*) OVER store, 0)) * 0.01 AS allocated_sales
FROM totals LEFT JOIN places USING (business_entity_id)
WINDOW store AS (PARTITION BY business_entity_id)
