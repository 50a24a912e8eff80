WITH plan_m AS (
  SELECT *, CASE upper(rtrim(cycle)) WHEN 'YEARLY' THEN 12 WHEN 'HALF-YEARLY' THEN 6
              WHEN 'QUARTERLY' THEN 3 WHEN 'MONTHLY' THEN 1 END AS m
  FROM tariffs),
plan_c AS (
  SELECT *, CAST(((CAST(price * 1000 AS BIGINT) * 2 + m) // (2 * m)) * 0.001 AS DECIMAL(8,3)) AS monthly_charges
  FROM plan_m),
issued AS (
  SELECT (SELECT max(transaction_id) FROM bills) + row_number() OVER (ORDER BY cust_plan_id) AS transaction_id,
         customer_id, CAST(month(CAST(start_date + INTERVAL 1 MONTH AS DATE)) AS INTEGER) AS month,
         CAST(year(CAST(start_date + INTERVAL 1 MONTH AS DATE)) AS INTEGER) AS year
  FROM subscriptions WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
bill AS (SELECT *, make_date(year, month, 1) AS d FROM issued),
act AS (
  SELECT b.transaction_id, p.monthly_charges,
         row_number() OVER (PARTITION BY b.transaction_id ORDER BY s.cust_plan_id DESC) AS rn
  FROM bill b
  JOIN subscriptions s ON s.customer_id = b.customer_id AND s.start_date <= b.d AND b.d <= s.end_date
  JOIN plan_c p ON p.plan_id = s.plan_id)
SELECT b.transaction_id, b.customer_id, b.month, b.year, a.monthly_charges AS total_amount,
       CAST(a.monthly_charges * 12 AS DECIMAL(18,3)) AS yearly_estimate
FROM bill b LEFT JOIN act a ON a.transaction_id = b.transaction_id AND a.rn = 1
