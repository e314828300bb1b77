SELECT business_entity_id AS reseller_id, name AS reseller, 'Reseller' AS business_type
FROM business_entity WHERE kind = 'store'
