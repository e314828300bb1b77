SELECT business_entity_id, entity.kind, city, state.name AS state_province, land.name AS country, postal_code
FROM business_entity entity JOIN business_entity_address USING (business_entity_id) JOIN address USING (address_id)
JOIN code_list state ON state.kind = 'state_province' AND state.code_id = state_province_id
JOIN code_list land ON land.kind = 'country_region' AND land.country_region_code = state.country_region_code
