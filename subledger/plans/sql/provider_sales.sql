SELECT t.sp_id, CAST(month(s.start_date) AS INTEGER) AS month, CAST(year(s.start_date) AS INTEGER) AS year, CAST(sum(t.price) AS DECIMAL(18,2)) AS sales
FROM subscriptions s JOIN tariffs t ON t.plan_id = s.plan_id
WHERE s.start_date IS NOT NULL GROUP BY ALL
