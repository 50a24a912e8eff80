WITH f AS (SELECT DISTINCT * FROM change_feed),
sp AS (
  SELECT change_id, upper(trim(action)) AS action, customer_id, changed_at,
         subscriber.customer_fname AS fn, subscriber.customer_lname AS ln, subscriber.address_line1 AS ad,
         subscriber.city AS ci, subscriber.state AS st, subscriber.zipcode AS zr, subscriber.phone_number AS ph,
         subscriber.email AS em, subscriber.date_of_birth AS dr,
         CASE WHEN regexp_full_match(trim(subscriber.zipcode), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN TRY_CAST(trim(subscriber.zipcode) AS INTEGER) END AS zi,
         CASE WHEN regexp_full_match(subscriber.date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(subscriber.date_of_birth, '%m/%d/%Y') AS DATE) END AS di
  FROM f WHERE entity = 'subscriber'),
sv AS (
  SELECT change_id, action, customer_id AS k, changed_at FROM sp
  WHERE customer_id IS NOT NULL AND action IN ('I', 'U', 'D') AND (action = 'D' OR (
      fn IS NOT NULL AND ln IS NOT NULL AND ad IS NOT NULL AND ci IS NOT NULL AND st IS NOT NULL AND zr IS NOT NULL
      AND em IS NOT NULL AND zi IS NOT NULL AND (dr IS NULL OR di IS NOT NULL) AND em LIKE '%@%.%'
      AND length(fn) <= 100 AND length(ln) <= 100 AND length(ci) <= 100 AND length(ad) <= 225 AND length(em) <= 225
      AND length(st) <= 2 AND coalesce(length(ph), 0) <= 20))),
tp AS (
  SELECT change_id, upper(trim(action)) AS action, cust_plan_id, changed_at,
         subscription.customer_id AS cr, subscription.plan_id AS pr, subscription.start_date AS sr, subscription.end_date AS er
  FROM f WHERE entity = 'subscription'),
tv AS (
  SELECT change_id, action, cust_plan_id AS k, changed_at FROM tp
  WHERE cust_plan_id IS NOT NULL AND action IN ('I', 'U', 'D') AND (action = 'D' OR (
      (cr IS NULL OR regexp_full_match(trim(cr), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') AND TRY_CAST(trim(cr) AS BIGINT) IS NOT NULL)
      AND (pr IS NULL OR regexp_full_match(trim(pr), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') AND TRY_CAST(trim(pr) AS BIGINT) IS NOT NULL)
      AND (sr IS NULL OR regexp_full_match(sr, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(sr, '%m/%d/%Y') IS NOT NULL)
      AND (er IS NULL OR regexp_full_match(er, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(er, '%m/%d/%Y') IS NOT NULL)))),
v AS (
  SELECT 'subscriber' AS entity, sv.*, EXISTS (SELECT 1 FROM subscribers b WHERE b.customer_id = sv.k) AS in_base FROM sv
  UNION ALL
  SELECT 'subscription', tv.*, EXISTS (SELECT 1 FROM subscriptions b WHERE b.cust_plan_id = tv.k) FROM tv),
s1 AS (
  SELECT *, coalesce(last_value(CASE action WHEN 'I' THEN TRUE WHEN 'D' THEN FALSE END IGNORE NULLS) OVER w, in_base) AS pb
  FROM v WINDOW w AS (PARTITION BY entity, k ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT change_id, entity, k AS entity_key, action, CAST(changed_at AS TIMESTAMP) AS action_date
FROM s1 WHERE (action = 'I' AND NOT pb) OR (action IN ('U', 'D') AND pb)
