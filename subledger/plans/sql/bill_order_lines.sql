WITH o AS (SELECT DISTINCT * FROM device_orders),
po AS (
  SELECT o.*, d.sp_id AS device_sp_id, d.asset_id IS NOT NULL AS device_known,
         CAST(CASE WHEN d.asset_id IS NULL THEN 0 ELSE o.quantity * d.price END AS DECIMAL(18,3)) AS amount
  FROM o LEFT JOIN devices d ON d.asset_id = o.asset_id)
SELECT po.customer_id, DATE '2019-03-15' AS from_date, DATE '2019-09-15' AS to_date, order_id, asset_id,
       order_desc, order_date, quantity, amount
FROM po WHERE po.customer_id IN (SELECT customer_id FROM subscribers)
  AND order_date BETWEEN DATE '2019-03-15' AND DATE '2019-09-15'
