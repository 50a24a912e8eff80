WITH RECURSIVE k AS (
  SELECT customer_id, lower(trim(customer_fname)) AS f, lower(trim(customer_lname)) AS l, 'e:' || lower(trim(email)) AS mk
  FROM subscribers WHERE length(trim(email)) > 0
  UNION
  SELECT customer_id, lower(trim(customer_fname)), lower(trim(customer_lname)), 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g')
  FROM subscribers WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7),
e AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM k a JOIN k b ON a.mk = b.mk AND a.f = b.f AND a.l = b.l),
r(node, label) AS (
  SELECT customer_id, customer_id FROM subscribers
  UNION
  SELECT e.dst, r.label FROM r JOIN e ON e.src = r.node),
m AS (SELECT node AS customer_id, min(label) AS kept_customer_id FROM r GROUP BY node HAVING min(label) <> node)
SELECT customer_id, kept_customer_id,
       (SELECT count(*) FROM subscriptions s WHERE s.customer_id = m.customer_id) AS subscriptions,
       (SELECT count(*) FROM signups s WHERE s.customer_id = m.customer_id) AS registrations,
       (SELECT count(*) FROM bills s WHERE s.customer_id = m.customer_id) AS bills,
       (SELECT count(DISTINCT order_id) FROM device_orders s WHERE s.customer_id = m.customer_id) AS orders
FROM m
