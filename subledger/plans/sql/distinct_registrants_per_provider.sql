SELECT sp_id, count(*) AS registrations, count(DISTINCT customer_id) AS customers FROM signups GROUP BY sp_id
