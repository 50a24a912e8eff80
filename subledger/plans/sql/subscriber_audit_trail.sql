WITH f AS (SELECT DISTINCT * FROM change_feed),
p AS (
  SELECT change_id, upper(trim(action)) AS action, customer_id, changed_at, received_at,
         subscriber.customer_fname AS fn, subscriber.customer_lname AS ln, subscriber.address_line1 AS ad,
         subscriber.city AS ci, subscriber.state AS st, subscriber.zipcode AS zr, subscriber.phone_number AS ph,
         subscriber.email AS em, subscriber.date_of_birth AS dr,
         CASE WHEN regexp_full_match(trim(subscriber.zipcode), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN TRY_CAST(trim(subscriber.zipcode) AS INTEGER) END AS zi,
         CASE WHEN regexp_full_match(subscriber.date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(subscriber.date_of_birth, '%m/%d/%Y') AS DATE) END AS di
  FROM f WHERE entity = 'subscriber'),
q AS (
  SELECT *, action IN ('I', 'U', 'D') AND (action = 'D' OR (
      fn IS NOT NULL AND ln IS NOT NULL AND ad IS NOT NULL AND ci IS NOT NULL AND st IS NOT NULL AND zr IS NOT NULL
      AND em IS NOT NULL AND zi IS NOT NULL AND (dr IS NULL OR di IS NOT NULL) AND em LIKE '%@%.%'
      AND length(fn) <= 100 AND length(ln) <= 100 AND length(ci) <= 100 AND length(ad) <= 225 AND length(em) <= 225
      AND length(st) <= 2 AND coalesce(length(ph), 0) <= 20)) AS valid
  FROM p),
v AS (
  SELECT q.change_id, q.action, q.customer_id, q.changed_at, b.customer_id IS NOT NULL AS in_base
  FROM q LEFT JOIN subscribers b ON b.customer_id = q.customer_id
  WHERE q.valid AND q.customer_id IS NOT NULL AND q.changed_at < TIMESTAMP '9999-12-31 00:00:00'),
s1 AS (
  SELECT *, coalesce(last_value(CASE action WHEN 'I' THEN TRUE WHEN 'D' THEN FALSE END IGNORE NULLS) OVER w, in_base) AS pb
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s2 AS (SELECT *, (action = 'I' AND NOT pb) OR (action IN ('U', 'D') AND pb) AS applied FROM s1),
s3 AS (
  SELECT *, last_value(CASE WHEN applied AND action IN ('I', 'U') THEN change_id END IGNORE NULLS) OVER w AS prior_change,
         last_value(CASE WHEN applied AND action IN ('I', 'U') THEN change_id END IGNORE NULLS) OVER wall AS final_change,
         coalesce(last_value(CASE action WHEN 'I' THEN TRUE WHEN 'D' THEN FALSE END IGNORE NULLS) OVER wall, in_base) AS final_present,
         row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn_last
  FROM s2
  WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wall AS (PARTITION BY customer_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
img AS (SELECT change_id, customer_id, fn, ln, ad, ci, st, zi, ph, em, di FROM q),
fin AS (SELECT customer_id, final_change, final_present FROM s3 WHERE rn_last = 1),
snapshot AS (
  SELECT * FROM subscribers WHERE customer_id NOT IN (SELECT customer_id FROM fin)
  UNION ALL
  SELECT fin.customer_id, coalesce(i.fn, b.customer_fname), CASE WHEN i.change_id IS NULL THEN b.customer_lname ELSE i.ln END,
         CASE WHEN i.change_id IS NULL THEN b.address_line1 ELSE i.ad END, CASE WHEN i.change_id IS NULL THEN b.city ELSE i.ci END,
         CASE WHEN i.change_id IS NULL THEN b.state ELSE i.st END, CASE WHEN i.change_id IS NULL THEN b.zipcode ELSE i.zi END,
         CASE WHEN i.change_id IS NULL THEN b.phone_number ELSE i.ph END, CASE WHEN i.change_id IS NULL THEN b.email ELSE i.em END,
         CASE WHEN i.change_id IS NULL THEN b.date_of_birth ELSE i.di END
  FROM fin LEFT JOIN img i ON i.change_id = fin.final_change LEFT JOIN subscribers b ON b.customer_id = fin.customer_id
  WHERE fin.final_present)
SELECT row_number() OVER (ORDER BY s3.changed_at, s3.change_id) AS customer_audit_id, s3.customer_id,
       CASE WHEN s3.action = 'I' THEN n.fn WHEN pi.change_id IS NOT NULL THEN pi.fn ELSE b.customer_fname END AS customer_fname,
       CASE WHEN s3.action = 'I' THEN n.ln WHEN pi.change_id IS NOT NULL THEN pi.ln ELSE b.customer_lname END AS customer_lname,
       CASE WHEN s3.action = 'I' THEN n.ad WHEN pi.change_id IS NOT NULL THEN pi.ad ELSE b.address_line1 END AS address_line1,
       CASE WHEN s3.action = 'I' THEN n.ci WHEN pi.change_id IS NOT NULL THEN pi.ci ELSE b.city END AS city,
       CASE WHEN s3.action = 'I' THEN n.st WHEN pi.change_id IS NOT NULL THEN pi.st ELSE b.state END AS state,
       CASE WHEN s3.action = 'I' THEN n.zi WHEN pi.change_id IS NOT NULL THEN pi.zi ELSE b.zipcode END AS zipcode,
       CASE WHEN s3.action = 'I' THEN n.ph WHEN pi.change_id IS NOT NULL THEN pi.ph ELSE b.phone_number END AS phone_number,
       CASE WHEN s3.action = 'I' THEN n.em WHEN pi.change_id IS NOT NULL THEN pi.em ELSE b.email END AS email,
       CASE WHEN s3.action = 'I' THEN n.di WHEN pi.change_id IS NOT NULL THEN pi.di ELSE b.date_of_birth END AS date_of_birth,
       s3.action, CAST(s3.changed_at AS TIMESTAMP) AS action_date
FROM s3 LEFT JOIN img n ON n.change_id = s3.change_id LEFT JOIN img pi ON pi.change_id = s3.prior_change
LEFT JOIN subscribers b ON b.customer_id = s3.customer_id
WHERE s3.applied
