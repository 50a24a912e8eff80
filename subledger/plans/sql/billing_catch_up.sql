WITH plan_m AS (
  SELECT *, CASE upper(rtrim(cycle)) WHEN 'YEARLY' THEN 12 WHEN 'HALF-YEARLY' THEN 6
              WHEN 'QUARTERLY' THEN 3 WHEN 'MONTHLY' THEN 1 END AS m
  FROM tariffs),
plan_c AS (
  SELECT *, CAST(((CAST(price * 1000 AS BIGINT) * 2 + m) // (2 * m)) * 0.001 AS DECIMAL(8,3)) AS monthly_charges
  FROM plan_m),
months AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '1990-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)),
active AS (
  SELECT s.customer_id, m.d, p.monthly_charges,
         row_number() OVER (PARTITION BY s.customer_id, m.d ORDER BY s.cust_plan_id DESC) AS rn
  FROM subscriptions s JOIN plan_c p ON p.plan_id = s.plan_id JOIN months m ON s.start_date <= m.d AND m.d <= s.end_date
  WHERE s.customer_id IS NOT NULL)
SELECT (SELECT max(transaction_id) FROM bills) + row_number() OVER (ORDER BY a.d, a.customer_id) AS transaction_id,
       a.customer_id, CAST(month(a.d) AS INTEGER) AS month, CAST(year(a.d) AS INTEGER) AS year,
       a.monthly_charges AS total_amount, CAST(a.monthly_charges * 12 AS DECIMAL(18,3)) AS yearly_estimate
FROM active a
WHERE a.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM bills b WHERE b.customer_id = a.customer_id AND b.month = month(a.d) AND b.year = year(a.d))
