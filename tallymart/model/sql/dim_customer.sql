-- Each account with the name and every address of its person.
WITH places AS (
    SELECT business_entity_id, city, state.name AS state_province, country.name AS country_region, postal_code
    FROM business_entity_address
    JOIN address USING (address_id)
    JOIN code_list state ON state.kind = 'state_province' AND state.code_id = state_province_id
    JOIN code_list country ON country.kind = 'country_region' AND country.country_region_code = state.country_region_code
), persons AS (
    SELECT business_entity_id,
           coalesce(first_name, '') || ' ' || coalesce(middle_name || ' ', '') || coalesce(last_name, '') AS full_name
    FROM business_entity WHERE kind = 'person'
)
SELECT 'AW' || right(repeat('0', 8) || customer_id::VARCHAR, 8) AS customer_id, full_name AS customer,
       city, state_province, country_region, postal_code
FROM persons JOIN places USING (business_entity_id) JOIN sales_customer ON person_id = business_entity_id
