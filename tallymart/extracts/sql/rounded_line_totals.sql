SELECT sales_order_detail_id, line_total, round(line_total, 2)::DECIMAL(38, 2) AS rounded_total FROM sales_order_detail
