SELECT product_id, coalesce(color, 'Sin Color / N/A') AS color FROM product
