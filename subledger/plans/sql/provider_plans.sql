SELECT t.plan_id, t.sp_id, p.sp_name, p.sp_email, p.sp_contact, t.plan_name, t.cycle, t.price,
       CASE WHEN t.has_wifi THEN 'WIFI, ' ELSE '' END || CASE WHEN t.has_tv THEN 'TV, ' ELSE '' END
       || CASE WHEN t.has_mobile THEN 'Mobile' ELSE '' END AS services_included
FROM tariffs t JOIN providers p ON p.sp_id = t.sp_id
