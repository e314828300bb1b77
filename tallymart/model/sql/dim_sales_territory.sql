-- Every territory, with its country's code.
SELECT territory_id, name AS region, country_region_code AS country_region, territory_group
FROM sales_territory
