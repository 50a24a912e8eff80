WITH plan_m AS (
  SELECT *, CASE upper(rtrim(cycle)) WHEN 'YEARLY' THEN 12 WHEN 'HALF-YEARLY' THEN 6
              WHEN 'QUARTERLY' THEN 3 WHEN 'MONTHLY' THEN 1 END AS m
  FROM tariffs),
plan_c AS (
  SELECT *, CAST(((CAST(price * 1000 AS BIGINT) * 2 + m) // (2 * m)) * 0.001 AS DECIMAL(8,3)) AS monthly_charges
  FROM plan_m),
lines AS (
  SELECT DISTINCT s.customer_id, p.sp_id, greatest(s.start_date, DATE '2019-03-15') AS st,
         least(s.end_date, DATE '2019-09-15') AS en, p.price, p.cycle, p.has_wifi, p.has_tv, p.has_mobile,
         p.monthly_charges
  FROM subscriptions s JOIN plan_c p ON p.plan_id = s.plan_id
  WHERE s.start_date <= DATE '2019-09-15' AND s.end_date >= DATE '2019-03-15'),
plan_part AS (
  SELECT customer_id, sum(monthly_charges * (12 * (year(en) - year(st)) + month(en) - month(st))) AS v
  FROM lines GROUP BY customer_id),
o AS (SELECT DISTINCT * FROM device_orders WHERE order_date BETWEEN DATE '2019-03-15' AND DATE '2019-09-15'),
order_part AS (
  SELECT o.customer_id, sum(CASE WHEN d.asset_id IS NULL THEN 0 ELSE o.quantity * d.price END) AS v
  FROM o LEFT JOIN devices d ON d.asset_id = o.asset_id GROUP BY o.customer_id)
SELECT c.customer_id, DATE '2019-03-15' AS from_date, DATE '2019-09-15' AS to_date,
       CAST(coalesce(p.v, 0) + coalesce(q.v, 0) AS DECIMAL(18,3)) AS total_charges
FROM subscribers c LEFT JOIN plan_part p ON p.customer_id = c.customer_id LEFT JOIN order_part q ON q.customer_id = c.customer_id
