WITH o AS (SELECT DISTINCT * FROM device_orders),
po AS (
  SELECT o.*, d.sp_id AS device_sp_id, d.asset_id IS NOT NULL AS device_known,
         CAST(CASE WHEN d.asset_id IS NULL THEN 0 ELSE o.quantity * d.price END AS DECIMAL(18,3)) AS amount
  FROM o LEFT JOIN devices d ON d.asset_id = o.asset_id)
SELECT c.customer_id,
  (SELECT count(*) FROM subscriptions s WHERE s.customer_id = c.customer_id) AS subscriptions,
  (SELECT count(*) FROM signups s WHERE s.customer_id = c.customer_id) AS registrations,
  (SELECT count(*) FROM bills s WHERE s.customer_id = c.customer_id) AS bills,
  (SELECT count(*) FROM po WHERE po.customer_id = c.customer_id) AS orders,
  CAST(coalesce((SELECT sum(amount) FROM po WHERE po.customer_id = c.customer_id), 0) AS DECIMAL(18,3)) AS order_total
FROM subscribers c
