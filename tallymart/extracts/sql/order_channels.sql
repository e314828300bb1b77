SELECT sales_order_id,
       if(NOT online_order_flag, 'Reseller (B2B / Distribuidores)', 'Internet (B2C / Venta Directa)') AS channel
FROM sales_order_header
