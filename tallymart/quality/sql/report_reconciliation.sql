-- Lines and sales of each population that a family of reports sees.
WITH ordered AS (
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
), of_stores AS (
    SELECT business_entity_id, line_total
    FROM ordered JOIN sales_customer USING (customer_id)
    JOIN business_entity ON kind = 'store' AND business_entity_id = store_id
), countries AS (
    SELECT country_region_code FROM code_list WHERE kind = 'country_region'
), populations (population, row_count, sales) AS (
    SELECT 'all', count(*), sum(line_total) FROM sales_order_detail
    UNION ALL
    SELECT 'with_order', count(*), sum(line_total) FROM ordered
    UNION ALL
    SELECT 'with_product', count(*), sum(line_total) FROM sales_order_detail JOIN product USING (product_id)
    UNION ALL
    SELECT 'with_category', count(*), sum(line_total)
    FROM sales_order_detail JOIN product USING (product_id)
    JOIN code_list sub ON sub.kind = 'product_subcategory' AND sub.code_id = product_subcategory_id
    JOIN code_list parent ON parent.kind = 'product_category' AND parent.code_id = sub.parent_id
    UNION ALL
    SELECT 'in_fact', count(*), sum(line_total)
    FROM ordered JOIN product USING (product_id) JOIN sales_customer USING (customer_id)
    JOIN sales_territory USING (territory_id)
    UNION ALL
    SELECT 'by_territory_country', count(*), sum(line_total)
    FROM ordered JOIN sales_territory USING (territory_id) JOIN countries USING (country_region_code)
    UNION ALL
    SELECT 'with_store', count(*), sum(line_total) FROM of_stores
    UNION ALL
    SELECT 'by_store_country', count(*), sum(line_total)
    FROM of_stores JOIN business_entity_address USING (business_entity_id) JOIN address USING (address_id)
    JOIN code_list ON kind = 'state_province' AND code_id = state_province_id
    JOIN countries USING (country_region_code)
)
SELECT population, row_count, coalesce(sales, 0) AS total_sales,
       total_sales - (SELECT coalesce(sum(line_total), 0) FROM sales_order_detail) AS difference
FROM populations
