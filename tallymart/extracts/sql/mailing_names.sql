SELECT business_entity_id, first_name || ' ' || last_name AS mailing_name FROM business_entity WHERE kind = 'person'
