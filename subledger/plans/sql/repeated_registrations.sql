SELECT customer_id, sp_id, count(*) AS registrations, min(reg_date) AS first_reg_date
FROM signups GROUP BY ALL HAVING count(*) > 1
