WITH RECURSIVE k AS (
  SELECT customer_id, 'e:' || lower(trim(email)) AS mk FROM subscribers
  WHERE email IS NOT NULL AND length(trim(email)) > 0
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM subscribers
  WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7),
e AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM k a JOIN k b ON a.mk = b.mk),
r(node, label) AS (
  SELECT customer_id, customer_id FROM subscribers
  UNION
  SELECT e.dst, r.label FROM r JOIN e ON e.src = r.node),
c AS (SELECT node AS customer_id, min(label) AS cluster_id FROM r GROUP BY node)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
