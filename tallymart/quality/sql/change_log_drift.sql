WITH names AS (
    SELECT DISTINCT ON (business_entity_id) * FROM business_entity_change
    ORDER BY change_date DESC, change_id DESC
), links AS (
    SELECT DISTINCT ON (business_entity_id, address_id) * FROM business_entity_address_change
    ORDER BY change_date DESC, change_id DESC
), places AS (
    SELECT DISTINCT ON (address_id) * FROM address_change ORDER BY change_date DESC, change_id DESC
), compared AS (
    SELECT 'business_entity' AS source, business_entity_id, NULL::BIGINT AS address_id,
        t.business_entity_id AS stored, change_id AS logged,
        concat_ws(',', if(t.name IS DISTINCT FROM l.name, 'name', NULL),
            if(t.first_name IS DISTINCT FROM l.first_name, 'first_name', NULL),
            if(t.middle_name IS DISTINCT FROM l.middle_name, 'middle_name', NULL),
            if(t.last_name IS DISTINCT FROM l.last_name, 'last_name', NULL)) AS unequal
    FROM business_entity t FULL JOIN names l USING (business_entity_id)
    UNION ALL
    SELECT 'business_entity_address', business_entity_id, address_id, t.address_id, change_id, ''
    FROM (SELECT DISTINCT * FROM business_entity_address) t
    FULL JOIN (FROM links WHERE linked) l USING (business_entity_id, address_id)
    UNION ALL
    SELECT 'address', NULL, address_id, t.address_id, change_id,
        concat_ws(',', if(t.city IS DISTINCT FROM l.city, 'city', NULL),
            if(t.state_province_id IS DISTINCT FROM l.state_province_id, 'state_province_id', NULL),
            if(t.postal_code IS DISTINCT FROM l.postal_code, 'postal_code', NULL))
    FROM address t FULL JOIN places l USING (address_id)
)
SELECT source, business_entity_id, address_id,
    CASE WHEN logged IS NULL THEN 'only_in_table' WHEN stored IS NULL THEN 'only_in_log'
         ELSE 'different' END AS issue,
    if(issue = 'different', unequal, NULL) AS differing_columns
FROM compared
WHERE logged IS NULL OR stored IS NULL OR unequal <> ''
