WITH plan_m AS (
  SELECT *, CASE upper(rtrim(cycle)) WHEN 'YEARLY' THEN 12 WHEN 'HALF-YEARLY' THEN 6
              WHEN 'QUARTERLY' THEN 3 WHEN 'MONTHLY' THEN 1 END AS m
  FROM tariffs),
plan_c AS (
  SELECT *, CAST(((CAST(price * 1000 AS BIGINT) * 2 + m) // (2 * m)) * 0.001 AS DECIMAL(8,3)) AS monthly_charges
  FROM plan_m),
months AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '1990-01-01', DATE '2060-12-01', INTERVAL 1 MONTH) g(d)),
held AS (
  SELECT s.customer_id, m.d, sum(p.monthly_charges) AS paid
  FROM subscriptions s JOIN plan_c p ON p.plan_id = s.plan_id JOIN months m ON s.start_date <= m.d AND m.d <= s.end_date
  WHERE s.customer_id IS NOT NULL GROUP BY s.customer_id, m.d),
cohorts AS (SELECT customer_id, min(d) AS c FROM held GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY c)
SELECT k.c AS cohort_month, h.d AS month, any_value(z.n) AS customers, count(*) AS active,
       count(*) FILTER (WHERE h.d > k.c AND b.customer_id IS NULL) AS returned, CAST(sum(h.paid) AS DECIMAL(18,3)) AS monthly_total
FROM held h JOIN cohorts k ON k.customer_id = h.customer_id JOIN sizes z ON z.c = k.c
LEFT JOIN held b ON b.customer_id = h.customer_id AND b.d = CAST(h.d - INTERVAL 1 MONTH AS DATE)
GROUP BY k.c, h.d
