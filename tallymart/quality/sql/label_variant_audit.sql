-- Spellings that equal another apart from case and surrounding spaces.
WITH spellings (field, spelling, row_count) AS (
    SELECT 'color', color, count(*) FROM product GROUP BY color
    UNION ALL SELECT 'card_type', card_type, count(*) FROM credit_card GROUP BY card_type
    UNION ALL SELECT 'city', city, count(*) FROM address GROUP BY city
)
SELECT *, first(spelling) OVER (variants ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
WHERE spelling IS NOT NULL
WINDOW variants AS (PARTITION BY field, lower(trim(spelling, ' ')))
QUALIFY count(*) OVER variants > 1
