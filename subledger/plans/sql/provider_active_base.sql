WITH plan_m AS (
  SELECT *, CASE upper(rtrim(cycle)) WHEN 'YEARLY' THEN 12 WHEN 'HALF-YEARLY' THEN 6
              WHEN 'QUARTERLY' THEN 3 WHEN 'MONTHLY' THEN 1 END AS m
  FROM tariffs),
plan_c AS (
  SELECT *, CAST(((CAST(price * 1000 AS BIGINT) * 2 + m) // (2 * m)) * 0.001 AS DECIMAL(8,3)) AS monthly_charges
  FROM plan_m)
SELECT p.sp_id, count(*) AS active_subscriptions, count(DISTINCT s.customer_id) AS active_customers,
       CAST(sum(p.monthly_charges) AS DECIMAL(18,3)) AS monthly_total
FROM subscriptions s JOIN plan_c p ON p.plan_id = s.plan_id
WHERE s.start_date <= DATE '2020-01-01' AND DATE '2020-01-01' <= s.end_date GROUP BY ALL
