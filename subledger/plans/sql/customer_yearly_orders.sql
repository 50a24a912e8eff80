WITH o AS (SELECT DISTINCT * FROM device_orders),
po AS (
  SELECT o.*, d.sp_id AS device_sp_id, d.asset_id IS NOT NULL AS device_known,
         CAST(CASE WHEN d.asset_id IS NULL THEN 0 ELSE o.quantity * d.price END AS DECIMAL(18,3)) AS amount
  FROM o LEFT JOIN devices d ON d.asset_id = o.asset_id)
SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(18,3)) AS order_total
FROM po GROUP BY ALL
