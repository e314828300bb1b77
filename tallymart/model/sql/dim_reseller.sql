-- Each store with every one of its addresses.
WITH places AS (
    SELECT business_entity_id, city, state.name AS state_province, country.name AS country_region, postal_code
    FROM business_entity_address
    JOIN address USING (address_id)
    JOIN code_list state ON state.kind = 'state_province' AND state.code_id = state_province_id
    JOIN code_list country ON country.kind = 'country_region' AND country.country_region_code = state.country_region_code
)
SELECT business_entity_id AS reseller_key, business_entity_id AS reseller_id, 'Reseller' AS business_type,
       name AS reseller, city, state_province, country_region, postal_code
FROM business_entity JOIN places USING (business_entity_id)
WHERE kind = 'store'
