SELECT cust_plan_id, start_date,
       CAST(start_date + to_months(CAST(1 + ('0x' || substr(md5('terms-2024:' || CAST(cust_plan_id AS VARCHAR)), 1, 8))::UBIGINT % 12 AS INTEGER)) AS DATE) AS end_date
FROM subscriptions
