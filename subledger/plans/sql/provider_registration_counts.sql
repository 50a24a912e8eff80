SELECT p.sp_id, p.sp_name, count(*) AS total_customers
FROM signups s JOIN providers p ON p.sp_id = s.sp_id GROUP BY ALL
