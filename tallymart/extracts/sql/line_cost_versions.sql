SELECT sales_order_detail_id, line.product_id, order_date, start_date AS version_start, standard_cost AS version_cost
FROM sales_order_detail line JOIN sales_order_header USING (sales_order_id)
LEFT JOIN product_cost_history version ON version.product_id = line.product_id
    AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
