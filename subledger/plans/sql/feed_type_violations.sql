WITH f AS (SELECT DISTINCT * FROM change_feed),
cells AS (
  SELECT change_id, entity, 'zipcode' AS field, subscriber.zipcode AS value,
         NOT regexp_full_match(trim(subscriber.zipcode), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') OR TRY_CAST(trim(subscriber.zipcode) AS INTEGER) IS NULL AS bad FROM f
  UNION ALL SELECT change_id, entity, 'date_of_birth', subscriber.date_of_birth,
         NOT regexp_full_match(subscriber.date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR try_strptime(subscriber.date_of_birth, '%m/%d/%Y') IS NULL FROM f
  UNION ALL SELECT change_id, entity, 'customer_fname', subscriber.customer_fname, length(subscriber.customer_fname) > 100 FROM f
  UNION ALL SELECT change_id, entity, 'customer_lname', subscriber.customer_lname, length(subscriber.customer_lname) > 100 FROM f
  UNION ALL SELECT change_id, entity, 'address_line1', subscriber.address_line1, length(subscriber.address_line1) > 225 FROM f
  UNION ALL SELECT change_id, entity, 'city', subscriber.city, length(subscriber.city) > 100 FROM f
  UNION ALL SELECT change_id, entity, 'state', subscriber.state, length(subscriber.state) > 2 FROM f
  UNION ALL SELECT change_id, entity, 'phone_number', subscriber.phone_number, length(subscriber.phone_number) > 20 FROM f
  UNION ALL SELECT change_id, entity, 'email', subscriber.email, length(subscriber.email) > 225 FROM f
  UNION ALL SELECT change_id, entity, 'customer_id', subscription.customer_id,
         NOT regexp_full_match(trim(subscription.customer_id), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') OR TRY_CAST(trim(subscription.customer_id) AS BIGINT) IS NULL FROM f
  UNION ALL SELECT change_id, entity, 'plan_id', subscription.plan_id,
         NOT regexp_full_match(trim(subscription.plan_id), '[[:space:]]*[+-]?[0-9]+[[:space:]]*') OR TRY_CAST(trim(subscription.plan_id) AS BIGINT) IS NULL FROM f
  UNION ALL SELECT change_id, entity, 'start_date', subscription.start_date,
         NOT regexp_full_match(subscription.start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR try_strptime(subscription.start_date, '%m/%d/%Y') IS NULL FROM f
  UNION ALL SELECT change_id, entity, 'end_date', subscription.end_date,
         NOT regexp_full_match(subscription.end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR try_strptime(subscription.end_date, '%m/%d/%Y') IS NULL FROM f)
SELECT change_id, entity, field, value FROM cells WHERE value IS NOT NULL AND bad
