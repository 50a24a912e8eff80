WITH r AS (
  SELECT customer_id, cust_plan_id, start_date, end_date FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
g AS (
  SELECT *, max(end_date) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, cust_plan_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
h AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_date > prev_end + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY start_date, end_date, cust_plan_id ROWS UNBOUNDED PRECEDING) AS span
  FROM g)
SELECT customer_id, min(start_date) AS span_start, max(end_date) AS span_end, count(*) AS subscriptions
FROM h GROUP BY customer_id, span
