WITH plan_m AS (
  SELECT *, CASE upper(rtrim(cycle)) WHEN 'YEARLY' THEN 12 WHEN 'HALF-YEARLY' THEN 6
              WHEN 'QUARTERLY' THEN 3 WHEN 'MONTHLY' THEN 1 END AS m
  FROM tariffs),
plan_c AS (
  SELECT *, CAST(((CAST(price * 1000 AS BIGINT) * 2 + m) // (2 * m)) * 0.001 AS DECIMAL(8,3)) AS monthly_charges
  FROM plan_m),
sub AS (SELECT * FROM subscriptions s WHERE s.customer_id IN (SELECT customer_id FROM subscribers)),
lines AS (
  SELECT DISTINCT s.customer_id, p.sp_id, greatest(s.start_date, DATE '2019-03-15') AS start_date,
         least(s.end_date, DATE '2019-09-15') AS end_date, p.price, p.cycle, p.has_wifi, p.has_tv, p.has_mobile,
         p.monthly_charges
  FROM sub s JOIN plan_c p ON p.plan_id = s.plan_id
  WHERE s.start_date <= DATE '2019-09-15' AND s.end_date >= DATE '2019-03-15')
SELECT DISTINCT customer_id, DATE '2019-03-15' AS from_date, DATE '2019-09-15' AS to_date, sp_id, start_date, end_date,
       price AS plan_price, cycle AS plan_cycle,
       CASE WHEN has_wifi THEN 'WIFI, ' ELSE '' END || CASE WHEN has_tv THEN 'TV, ' ELSE '' END
       || CASE WHEN has_mobile THEN 'Mobile' ELSE '' END AS services_included, monthly_charges
FROM lines
