SELECT sum(line_total) AS total_sales, sum(order_qty)::BIGINT AS units_sold FROM sales_order_detail
