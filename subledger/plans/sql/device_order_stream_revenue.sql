WITH o AS (SELECT DISTINCT * FROM device_orders)
SELECT d.sp_id, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month, count(*) AS orders,
       CAST(sum(o.quantity) AS BIGINT) AS units,
       CAST(sum(CASE WHEN d.asset_id IS NULL THEN 0 ELSE o.quantity * d.price END) AS DECIMAL(18,3)) AS revenue
FROM o LEFT JOIN devices d ON d.asset_id = o.asset_id GROUP BY ALL
