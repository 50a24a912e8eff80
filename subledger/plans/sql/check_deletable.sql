WITH r AS (SELECT DISTINCT customer_id FROM change_feed WHERE entity = 'subscriber' AND upper(trim(action)) = 'D' AND customer_id IS NOT NULL),
c AS (
  SELECT customer_id, 'signups' AS child_table FROM signups
  UNION ALL SELECT customer_id, 'subscriptions' FROM subscriptions
  UNION ALL SELECT customer_id, 'device_orders' FROM device_orders
  UNION ALL SELECT customer_id, 'bills' FROM bills)
SELECT c.customer_id, child_table, count(*) AS child_rows FROM c JOIN r ON r.customer_id = c.customer_id GROUP BY ALL
