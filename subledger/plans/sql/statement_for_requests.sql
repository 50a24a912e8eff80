WITH charged AS (
  SELECT s.customer_id, s.start_date, s.end_date, t.sp_id, t.price, t.cycle, t.has_wifi, t.has_tv, t.has_mobile,
    CASE lower(rtrim(t.cycle))
      WHEN 'yearly' THEN round(t.price::DECIMAL(18,8) / 12, 3) WHEN 'half-yearly' THEN round(t.price::DECIMAL(18,8) / 6, 3)
      WHEN 'quarterly' THEN round(t.price::DECIMAL(18,8) / 3, 3) WHEN 'monthly' THEN t.price END::DECIMAL(8,3) AS charge
  FROM subscriptions s JOIN tariffs t USING (plan_id)),
plan_lines AS (
  SELECT DISTINCT r.request_id, c.sp_id, greatest(c.start_date, r.from_date) AS s, least(c.end_date, r.to_date) AS e,
    c.price, c.cycle, c.has_wifi, c.has_tv, c.has_mobile, c.charge
  FROM statement_requests r JOIN charged c ON c.customer_id = r.customer_id AND c.start_date <= r.to_date AND c.end_date >= r.from_date),
plans AS (
  SELECT request_id, count(*) AS n, sum(charge * (12 * (year(e) - year(s)) + month(e) - month(s))) AS total
  FROM plan_lines GROUP BY request_id),
orders AS (
  SELECT r.request_id, count(*) AS n, sum(CASE WHEN d.asset_id IS NULL THEN 0 ELSE o.quantity * d.price END) AS total
  FROM statement_requests r
  JOIN (SELECT DISTINCT order_id, customer_id, asset_id, order_date, quantity FROM device_orders) o
    ON o.customer_id = r.customer_id AND o.order_date BETWEEN r.from_date AND r.to_date
  LEFT JOIN devices d ON d.asset_id = o.asset_id GROUP BY r.request_id)
SELECT r.request_id, r.customer_id, r.from_date, r.to_date,
  coalesce(p.n, 0)::BIGINT AS plan_lines, coalesce(p.total, 0)::DECIMAL(18,3) AS plan_charges,
  coalesce(o.n, 0)::BIGINT AS order_lines, coalesce(o.total, 0)::DECIMAL(18,3) AS order_charges,
  (coalesce(p.total, 0) + coalesce(o.total, 0))::DECIMAL(18,3) AS total_charges
FROM (SELECT DISTINCT * FROM statement_requests) r LEFT JOIN plans p USING (request_id) LEFT JOIN orders o USING (request_id)
