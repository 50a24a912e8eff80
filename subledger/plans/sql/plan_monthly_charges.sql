WITH plan_m AS (
  SELECT *, CASE upper(rtrim(cycle)) WHEN 'YEARLY' THEN 12 WHEN 'HALF-YEARLY' THEN 6
              WHEN 'QUARTERLY' THEN 3 WHEN 'MONTHLY' THEN 1 END AS m
  FROM tariffs),
plan_c AS (
  SELECT *, CAST(((CAST(price * 1000 AS BIGINT) * 2 + m) // (2 * m)) * 0.001 AS DECIMAL(8,3)) AS monthly_charges
  FROM plan_m)
SELECT plan_id, price, cycle, monthly_charges FROM plan_c
