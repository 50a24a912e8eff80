WITH months AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '1990-01-01', DATE '2060-12-01', INTERVAL 1 MONTH) g(d)),
held AS (
  SELECT DISTINCT s.customer_id, t.sp_id, m.d
  FROM subscriptions s JOIN tariffs t ON t.plan_id = s.plan_id JOIN months m ON s.start_date <= m.d AND m.d <= s.end_date
  WHERE s.customer_id IS NOT NULL),
moved AS (SELECT customer_id, sp_id, CAST(d + INTERVAL 1 MONTH AS DATE) AS d FROM held),
gained AS (SELECT * FROM held EXCEPT SELECT * FROM moved),
lost AS (SELECT * FROM moved EXCEPT SELECT * FROM held),
counts AS (
  SELECT sp_id, d, 1 AS active, 0 AS gained, 0 AS lost, 0 AS switched FROM held
  UNION ALL SELECT sp_id, d, 0, 1, 0, 0 FROM gained
  UNION ALL SELECT sp_id, d, 0, 0, 1, CASE WHEN EXISTS (
    SELECT 1 FROM gained g WHERE g.customer_id = l.customer_id AND g.d = l.d AND g.sp_id <> l.sp_id) THEN 1 ELSE 0 END FROM lost l)
SELECT sp_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(sum(active) AS BIGINT) AS active,
       CAST(sum(gained) AS BIGINT) AS gained, CAST(sum(lost) AS BIGINT) AS lost, CAST(sum(switched) AS BIGINT) AS switched
FROM counts GROUP BY sp_id, d
