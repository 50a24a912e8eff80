WITH ok_providers AS (
  SELECT sp_id FROM providers WHERE length(sp_name) <= 50 AND length(sp_email) <= 50 AND length(sp_contact) <= 50),
own_tariffs AS (
  SELECT plan_id, sp_id, coalesce(length(plan_name) > 20, FALSE) OR coalesce(length(plan_desc) > 50, FALSE)
    OR coalesce(upper(rtrim(cycle)) NOT IN ('YEARLY', 'HALF-YEARLY', 'QUARTERLY', 'MONTHLY'), FALSE) AS own FROM tariffs),
ok_tariffs AS (SELECT plan_id FROM own_tariffs WHERE NOT own AND sp_id IN (SELECT sp_id FROM ok_providers)),
own_devices AS (
  SELECT asset_id, sp_id, coalesce(length(asset_name) > 20, FALSE) OR coalesce(length(description) > 50, FALSE) AS own FROM devices),
ok_devices AS (SELECT asset_id FROM own_devices WHERE NOT own AND (sp_id IS NULL OR sp_id IN (SELECT sp_id FROM ok_providers))),
own_subscribers AS (
  SELECT customer_id, city IS NULL OR state IS NULL OR zipcode IS NULL OR email IS NULL OR email NOT LIKE '%@%.%'
    OR length(customer_fname) > 100 OR length(customer_lname) > 100 OR length(city) > 100 OR length(address_line1) > 225
    OR length(email) > 225 OR length(state) > 2 OR coalesce(length(phone_number) > 20, FALSE) AS own FROM subscribers),
ok_subscribers AS (SELECT customer_id FROM own_subscribers WHERE NOT own),
judged AS (
  SELECT 'providers' AS table_name, sp_id AS row_key, sp_id NOT IN (SELECT sp_id FROM ok_providers) AS own, FALSE AS lost FROM providers
  UNION ALL SELECT 'tariffs', plan_id, own, sp_id NOT IN (SELECT sp_id FROM ok_providers) FROM own_tariffs
  UNION ALL SELECT 'wifi_terms', wplan_id, FALSE, wplan_id NOT IN (SELECT plan_id FROM ok_tariffs) FROM wifi_terms
  UNION ALL SELECT 'tv_terms', tplan_id, coalesce(length(tname) > 40, FALSE) OR coalesce(length(tv_services) > 50, FALSE),
    tplan_id NOT IN (SELECT plan_id FROM ok_tariffs) FROM tv_terms
  UNION ALL SELECT 'mobile_terms', mplan_id, coalesce(length(calling) > 20, FALSE) OR coalesce(length(sms) > 20, FALSE),
    mplan_id NOT IN (SELECT plan_id FROM ok_tariffs) FROM mobile_terms
  UNION ALL SELECT 'devices', asset_id, own, coalesce(sp_id NOT IN (SELECT sp_id FROM ok_providers), FALSE) FROM own_devices
  UNION ALL SELECT 'subscribers', customer_id, own, FALSE FROM own_subscribers
  UNION ALL SELECT 'signups', reg_id, FALSE, sp_id NOT IN (SELECT sp_id FROM ok_providers)
    OR customer_id NOT IN (SELECT customer_id FROM ok_subscribers) FROM signups
  UNION ALL SELECT 'subscriptions', cust_plan_id, FALSE, coalesce(plan_id NOT IN (SELECT plan_id FROM ok_tariffs), FALSE)
    OR coalesce(customer_id NOT IN (SELECT customer_id FROM ok_subscribers), FALSE) FROM subscriptions
  UNION ALL SELECT 'bills', transaction_id, FALSE, customer_id NOT IN (SELECT customer_id FROM ok_subscribers) FROM bills
  UNION ALL SELECT 'device_orders', order_id, coalesce(length(order_desc) > 200, FALSE),
    customer_id NOT IN (SELECT customer_id FROM ok_subscribers) OR asset_id NOT IN (SELECT asset_id FROM ok_devices) FROM device_orders)
SELECT DISTINCT table_name, row_key, CASE WHEN own THEN 'own' ELSE 'reference' END AS reason FROM judged WHERE own OR lost
