-- The three countries with the highest sales, by the order's territory.
SELECT land.name AS country, round(sum(line_total), 2) AS total_sales, sum(order_qty)::BIGINT AS units_sold
FROM sales_order_detail
JOIN sales_order_header USING (sales_order_id)
JOIN sales_territory USING (territory_id)
JOIN code_list land USING (country_region_code)
WHERE kind = 'country_region'
GROUP BY ALL
ORDER BY total_sales DESC, country
LIMIT 3
