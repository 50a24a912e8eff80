WITH f AS (SELECT DISTINCT * FROM change_feed),
p AS (
  SELECT change_id, upper(trim(action)) AS action, cust_plan_id, changed_at, received_at,
         subscription.customer_id AS cr, subscription.plan_id AS pr, subscription.start_date AS sr, subscription.end_date AS er,
         CASE WHEN regexp_full_match(trim(subscription.customer_id), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN TRY_CAST(trim(subscription.customer_id) AS BIGINT) END AS ci,
         CASE WHEN regexp_full_match(trim(subscription.plan_id), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN TRY_CAST(trim(subscription.plan_id) AS BIGINT) END AS pi,
         CASE WHEN regexp_full_match(subscription.start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(subscription.start_date, '%m/%d/%Y') AS DATE) END AS si,
         CASE WHEN regexp_full_match(subscription.end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(subscription.end_date, '%m/%d/%Y') AS DATE) END AS ei
  FROM f WHERE entity = 'subscription'),
q AS (
  SELECT *, action IN ('I', 'U', 'D') AND (action = 'D' OR (
      (cr IS NULL OR ci IS NOT NULL) AND (pr IS NULL OR pi IS NOT NULL) AND (sr IS NULL OR si IS NOT NULL)
      AND (er IS NULL OR ei IS NOT NULL))) AS valid
  FROM p),
v AS (
  SELECT q.change_id, q.action, q.cust_plan_id, q.changed_at, b.cust_plan_id IS NOT NULL AS in_base
  FROM q LEFT JOIN subscriptions b ON b.cust_plan_id = q.cust_plan_id
  WHERE q.valid AND q.cust_plan_id IS NOT NULL),
s1 AS (
  SELECT *, coalesce(last_value(CASE action WHEN 'I' THEN TRUE WHEN 'D' THEN FALSE END IGNORE NULLS) OVER w, in_base) AS pb
  FROM v WINDOW w AS (PARTITION BY cust_plan_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s2 AS (SELECT *, (action = 'I' AND NOT pb) OR (action IN ('U', 'D') AND pb) AS applied FROM s1),
s3 AS (
  SELECT *, last_value(CASE WHEN applied AND action IN ('I', 'U') THEN change_id END IGNORE NULLS) OVER w AS prior_change,
         last_value(CASE WHEN applied AND action IN ('I', 'U') THEN change_id END IGNORE NULLS) OVER wall AS final_change,
         coalesce(last_value(CASE action WHEN 'I' THEN TRUE WHEN 'D' THEN FALSE END IGNORE NULLS) OVER wall, in_base) AS final_present,
         row_number() OVER (PARTITION BY cust_plan_id ORDER BY changed_at DESC, change_id DESC) AS rn_last
  FROM s2
  WINDOW w AS (PARTITION BY cust_plan_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wall AS (PARTITION BY cust_plan_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
img AS (SELECT change_id, ci, pi, si, ei FROM q),
fin AS (SELECT cust_plan_id, final_change, final_present FROM s3 WHERE rn_last = 1),
snapshot AS (
  SELECT * FROM subscriptions WHERE cust_plan_id NOT IN (SELECT cust_plan_id FROM fin)
  UNION ALL
  SELECT fin.cust_plan_id,
         CASE WHEN i.change_id IS NULL THEN b.customer_id ELSE i.ci END, CASE WHEN i.change_id IS NULL THEN b.plan_id ELSE i.pi END,
         CASE WHEN i.change_id IS NULL THEN b.start_date ELSE i.si END, CASE WHEN i.change_id IS NULL THEN b.end_date ELSE i.ei END
  FROM fin LEFT JOIN img i ON i.change_id = fin.final_change LEFT JOIN subscriptions b ON b.cust_plan_id = fin.cust_plan_id
  WHERE fin.final_present),
plan_m AS (
  SELECT *, CASE upper(rtrim(cycle)) WHEN 'YEARLY' THEN 12 WHEN 'HALF-YEARLY' THEN 6
              WHEN 'QUARTERLY' THEN 3 WHEN 'MONTHLY' THEN 1 END AS m
  FROM tariffs),
plan_c AS (
  SELECT *, CAST(((CAST(price * 1000 AS BIGINT) * 2 + m) // (2 * m)) * 0.001 AS DECIMAL(8,3)) AS monthly_charges
  FROM plan_m),
eras(era, cust_plan_id, customer_id, plan_id, start_date, end_date) AS (
  SELECT 'before', * FROM subscriptions UNION ALL SELECT 'after', * FROM snapshot),
bill AS (SELECT *, CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS d FROM bills),
act AS (
  SELECT b.transaction_id, e.era, p.monthly_charges,
         row_number() OVER (PARTITION BY b.transaction_id, e.era ORDER BY e.cust_plan_id DESC) AS rn
  FROM bill b JOIN eras e ON e.customer_id = b.customer_id AND e.start_date <= b.d AND b.d <= e.end_date
  JOIN plan_c p ON p.plan_id = e.plan_id)
SELECT b.transaction_id, b.customer_id, b.month, b.year, o.monthly_charges AS old_amount, n.monthly_charges AS new_amount,
       CAST(coalesce(n.monthly_charges, 0) - coalesce(o.monthly_charges, 0) AS DECIMAL(18,3)) AS difference
FROM bills b
LEFT JOIN act o ON o.transaction_id = b.transaction_id AND o.era = 'before' AND o.rn = 1
LEFT JOIN act n ON n.transaction_id = b.transaction_id AND n.era = 'after' AND n.rn = 1
WHERE o.monthly_charges IS DISTINCT FROM n.monthly_charges
