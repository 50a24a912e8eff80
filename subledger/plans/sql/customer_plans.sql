SELECT s.cust_plan_id, s.customer_id, c.customer_fname, c.customer_lname, c.email, p.sp_name,
       s.plan_id, t.plan_name, t.price, s.start_date, s.end_date
FROM subscriptions s
JOIN subscribers c ON c.customer_id = s.customer_id
JOIN tariffs t ON t.plan_id = s.plan_id
JOIN providers p ON p.sp_id = t.sp_id
