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
  FROM p)
SELECT change_id, action, customer_id, changed_at,
       CASE WHEN action <> 'D' THEN fn END AS customer_fname, CASE WHEN action <> 'D' THEN ln END AS customer_lname,
       CASE WHEN action <> 'D' THEN ad END AS address_line1, CASE WHEN action <> 'D' THEN ci END AS city,
       CASE WHEN action <> 'D' THEN st END AS state, CASE WHEN action <> 'D' THEN zi END AS zipcode,
       CASE WHEN action <> 'D' THEN ph END AS phone_number, CASE WHEN action <> 'D' THEN em END AS email,
       CASE WHEN action <> 'D' THEN di END AS date_of_birth, valid
FROM q
