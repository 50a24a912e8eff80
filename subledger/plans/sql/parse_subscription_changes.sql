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
  FROM p)
SELECT change_id, action, cust_plan_id, changed_at,
       CASE WHEN action <> 'D' THEN ci END AS customer_id, CASE WHEN action <> 'D' THEN pi END AS plan_id,
       CASE WHEN action <> 'D' THEN si END AS start_date, CASE WHEN action <> 'D' THEN ei END AS end_date, valid
FROM q
