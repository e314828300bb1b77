SELECT business_entity_id,
       coalesce(first_name, '') || ' ' || coalesce(middle_name || ' ', '') || coalesce(last_name, '') AS full_name
FROM business_entity WHERE kind = 'person'
