SELECT item.product_id, sum(order_qty * coalesce(version.standard_cost, item.standard_cost)) AS total_cost
FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN product item USING (product_id)
LEFT JOIN product_cost_history version ON version.product_id = item.product_id
    AND order_date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
GROUP BY ALL
