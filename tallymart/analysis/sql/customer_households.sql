-- Accounts connected through shared persons and addresses; the smallest id spreads along the links.
WITH RECURSIVE accounts AS (
    SELECT customer_id, person_id
    FROM sales_customer JOIN business_entity ON kind = 'person' AND business_entity_id = person_id
), ties AS (
    SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY person_id) AS other FROM accounts
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address_id)
    FROM accounts JOIN business_entity_address ON business_entity_id = person_id
), links AS (
    SELECT one, other FROM ties UNION SELECT other, one FROM ties
), reached (customer_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) >= one
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE other > origin
), households AS (
    SELECT customer_id, min(origin) AS household_id FROM reached GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY household_id) AS household_size FROM households
