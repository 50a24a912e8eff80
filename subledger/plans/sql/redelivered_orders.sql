SELECT order_id, count(*) AS copies,
       count(DISTINCT (customer_id, asset_id, order_desc, order_date, quantity)) = 1
       AND count(DISTINCT order_desc IS NULL) = 1 AS identical
FROM device_orders GROUP BY order_id HAVING count(*) > 1
