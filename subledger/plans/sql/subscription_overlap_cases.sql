WITH s AS (
  SELECT start_date AS s, end_date AS e FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND plan_id IN (SELECT plan_id FROM tariffs)),
k AS (SELECT DATE '2019-03-15' AS f, DATE '2019-09-15' AS t),
cases AS (SELECT * FROM (VALUES (1), (2), (3), (4)) v(case_no))
SELECT case_no, (SELECT count(*) FROM s, k WHERE
  CASE case_no WHEN 1 THEN f <= s AND s <= t AND f <= e AND e <= t
               WHEN 2 THEN s <= f AND f <= e AND s <= t AND t <= e
               WHEN 3 THEN s <= f AND f <= e AND e <= t
               ELSE f <= s AND s <= t AND t <= e END) AS subscriptions
FROM cases
