WITH o AS (SELECT DISTINCT * FROM device_orders)
SELECT o.order_id, o.customer_id, c.customer_fname, c.customer_lname, d.asset_name
FROM o JOIN subscribers c ON c.customer_id = o.customer_id JOIN devices d ON d.asset_id = o.asset_id
