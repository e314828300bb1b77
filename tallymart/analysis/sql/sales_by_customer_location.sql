WITH pairs AS (
    SELECT DISTINCT business_entity_id, address_id
    FROM business_entity_address_change JOIN business_entity USING (business_entity_id)
    WHERE kind = 'person'
), moments AS (
    SELECT business_entity_id, address_id, change_date AS moment
    FROM pairs JOIN business_entity_address_change USING (business_entity_id, address_id)
    UNION SELECT business_entity_id, address_id, change_date
    FROM pairs JOIN business_entity_change USING (business_entity_id)
    UNION SELECT business_entity_id, address_id, change_date
    FROM pairs JOIN address_change USING (address_id)
), logged AS (
    SELECT m.*,
        (SELECT max_by(n, (change_date, change_id)) FROM business_entity_change n
         WHERE n.business_entity_id = m.business_entity_id AND change_date <= moment) AS person,
        (SELECT max_by(linked, (change_date, change_id)) FROM business_entity_address_change l
         WHERE l.business_entity_id = m.business_entity_id AND l.address_id = m.address_id
           AND change_date <= moment) AS linked,
        (SELECT max_by(a, (change_date, change_id)) FROM address_change a
         WHERE a.address_id = m.address_id AND change_date <= moment) AS place
    FROM moments m
), states AS (
    SELECT s.code_id, s.name AS state, min_by(c.name, c.code_id) AS country
    FROM code_list s JOIN code_list c USING (country_region_code)
    WHERE s.kind = 'state_province' AND c.kind = 'country_region'
    GROUP BY ALL
), shown AS (
    SELECT business_entity_id, address_id, moment,
        CASE WHEN linked AND person.change_id IS NOT NULL AND code_id IS NOT NULL THEN [
            concat(person.first_name, ' ', person.middle_name || ' ', person.last_name),
            place.city, state, country, place.postal_code] END AS texts
    FROM logged LEFT JOIN states ON code_id = place.state_province_id
), changed AS (
    SELECT * FROM shown
    QUALIFY texts IS DISTINCT FROM
        lag(texts) OVER (PARTITION BY business_entity_id, address_id ORDER BY moment)
), periods AS (
    SELECT *, lead(moment) OVER (PARTITION BY business_entity_id, address_id ORDER BY moment)
        AS valid_to
    FROM changed
), versions AS (
    SELECT c.customer_id AS customer_key, address_id, moment AS valid_from, valid_to,
        'AW' || right('00000000' || c.customer_id, 8) AS customer_id, texts[1] AS customer,
        texts[2] AS city, texts[3] AS state_province, texts[4] AS country_region,
        texts[5] AS postal_code
    FROM periods JOIN sales_customer c ON person_id = business_entity_id
    WHERE texts IS NOT NULL
), orders AS (
    SELECT year(order_date)::INTEGER AS year, country_region, state_province, city, h.customer_id,
        (SELECT coalesce(sum(line_total), 0) FROM sales_order_detail d
         WHERE d.sales_order_id = h.sales_order_id) AS sales,
        v.customer_key IS NOT NULL AND NOT EXISTS (
            FROM versions o WHERE o.customer_key = v.customer_key
                AND o.address_id = v.address_id AND o.valid_to IS NULL) AS former
    FROM sales_order_header h LEFT JOIN versions v ON customer_key = h.customer_id
        AND valid_from <= order_date AND order_date < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY address_id) = 1
)
SELECT year, country_region, state_province, city, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count, sum(sales) AS total_sales,
    coalesce(sum(sales) FILTER (former), 0) AS former_address_sales
FROM orders
GROUP BY ALL
