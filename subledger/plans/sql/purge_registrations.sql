WITH pairs AS (
  SELECT DISTINCT s.customer_id, t.sp_id FROM subscriptions s JOIN tariffs t ON t.plan_id = s.plan_id
  WHERE s.customer_id IS NOT NULL),
low AS (SELECT customer_id, min(sp_id) AS lowest FROM pairs GROUP BY customer_id),
realigned AS (
  SELECT g.reg_id,
         CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.customer_id = g.customer_id AND p.sp_id = g.sp_id) THEN g.sp_id
              ELSE coalesce(l.lowest, g.sp_id) END AS sp_id,
         g.customer_id, g.reg_date
  FROM signups g LEFT JOIN low l ON l.customer_id = g.customer_id)
SELECT reg_id, sp_id, customer_id, reg_date FROM signups g
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.customer_id = g.customer_id AND p.sp_id = g.sp_id)
