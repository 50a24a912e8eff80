SELECT DISTINCT * FROM (
  SELECT 'providers' AS table_name, 'not_null:' || c AS rule, sp_id AS row_key FROM (
    SELECT sp_id, unnest([CASE WHEN sp_id IS NULL THEN 'sp_id' END, CASE WHEN sp_name IS NULL THEN 'sp_name' END,
                          CASE WHEN sp_email IS NULL THEN 'sp_email' END, CASE WHEN sp_contact IS NULL THEN 'sp_contact' END]) AS c
    FROM providers) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'tariffs', 'not_null:' || c, plan_id FROM (
    SELECT plan_id, unnest([CASE WHEN sp_id IS NULL THEN 'sp_id' END, CASE WHEN has_tv IS NULL THEN 'has_tv' END,
                            CASE WHEN has_wifi IS NULL THEN 'has_wifi' END, CASE WHEN has_mobile IS NULL THEN 'has_mobile' END]) AS c
    FROM tariffs) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'subscribers', 'not_null:' || c, customer_id FROM (
    SELECT customer_id, unnest([CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN customer_fname IS NULL THEN 'customer_fname' END, CASE WHEN customer_lname IS NULL THEN 'customer_lname' END,
      CASE WHEN address_line1 IS NULL THEN 'address_line1' END, CASE WHEN city IS NULL THEN 'city' END,
      CASE WHEN state IS NULL THEN 'state' END, CASE WHEN zipcode IS NULL THEN 'zipcode' END,
      CASE WHEN email IS NULL THEN 'email' END]) AS c
    FROM subscribers) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'signups', 'not_null:' || c, reg_id FROM (
    SELECT reg_id, unnest([CASE WHEN sp_id IS NULL THEN 'sp_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END]) AS c
    FROM signups) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'bills', 'not_null:' || c, transaction_id FROM (
    SELECT transaction_id, unnest([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN month IS NULL THEN 'month' END,
      CASE WHEN year IS NULL THEN 'year' END]) AS c
    FROM bills) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'device_orders', 'not_null:' || c, order_id FROM (
    SELECT order_id, unnest([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN asset_id IS NULL THEN 'asset_id' END, CASE WHEN order_date IS NULL THEN 'order_date' END,
      CASE WHEN quantity IS NULL THEN 'quantity' END]) AS c
    FROM device_orders) WHERE c IS NOT NULL
  UNION ALL SELECT 'providers', 'duplicate_key', sp_id FROM providers WHERE sp_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'tariffs', 'duplicate_key', plan_id FROM tariffs WHERE plan_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'wifi_terms', 'duplicate_key', wplan_id FROM wifi_terms WHERE wplan_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'tv_terms', 'duplicate_key', tplan_id FROM tv_terms WHERE tplan_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'mobile_terms', 'duplicate_key', mplan_id FROM mobile_terms WHERE mplan_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'devices', 'duplicate_key', asset_id FROM devices WHERE asset_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'subscribers', 'duplicate_key', customer_id FROM subscribers WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'signups', 'duplicate_key', reg_id FROM signups WHERE reg_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'subscriptions', 'duplicate_key', cust_plan_id FROM subscriptions WHERE cust_plan_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'bills', 'duplicate_key', transaction_id FROM bills WHERE transaction_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'device_orders', 'duplicate_key', order_id FROM device_orders WHERE order_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'tariffs', 'fk:sp_id', plan_id FROM tariffs WHERE sp_id IS NOT NULL AND sp_id NOT IN (SELECT sp_id FROM providers WHERE sp_id IS NOT NULL)
  UNION ALL SELECT 'devices', 'fk:sp_id', asset_id FROM devices WHERE sp_id IS NOT NULL AND sp_id NOT IN (SELECT sp_id FROM providers WHERE sp_id IS NOT NULL)
  UNION ALL SELECT 'signups', 'fk:sp_id', reg_id FROM signups WHERE sp_id IS NOT NULL AND sp_id NOT IN (SELECT sp_id FROM providers WHERE sp_id IS NOT NULL)
  UNION ALL SELECT 'subscriptions', 'fk:plan_id', cust_plan_id FROM subscriptions WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM tariffs WHERE plan_id IS NOT NULL)
  UNION ALL SELECT 'wifi_terms', 'fk:wplan_id', wplan_id FROM wifi_terms WHERE wplan_id IS NOT NULL AND wplan_id NOT IN (SELECT plan_id FROM tariffs WHERE plan_id IS NOT NULL)
  UNION ALL SELECT 'tv_terms', 'fk:tplan_id', tplan_id FROM tv_terms WHERE tplan_id IS NOT NULL AND tplan_id NOT IN (SELECT plan_id FROM tariffs WHERE plan_id IS NOT NULL)
  UNION ALL SELECT 'mobile_terms', 'fk:mplan_id', mplan_id FROM mobile_terms WHERE mplan_id IS NOT NULL AND mplan_id NOT IN (SELECT plan_id FROM tariffs WHERE plan_id IS NOT NULL)
  UNION ALL SELECT 'signups', 'fk:customer_id', reg_id FROM signups WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'subscriptions', 'fk:customer_id', cust_plan_id FROM subscriptions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'bills', 'fk:customer_id', transaction_id FROM bills WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'device_orders', 'fk:customer_id', order_id FROM device_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'device_orders', 'fk:asset_id', order_id FROM device_orders WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM devices WHERE asset_id IS NOT NULL)
  UNION ALL SELECT 'subscribers', 'email', customer_id FROM subscribers WHERE email IS NOT NULL AND NOT (email LIKE '%@%.%')
  UNION ALL SELECT 'tariffs', 'cycle', plan_id FROM tariffs WHERE cycle IS NOT NULL
    AND upper(rtrim(cycle)) NOT IN ('YEARLY', 'HALF-YEARLY', 'QUARTERLY', 'MONTHLY')
)
