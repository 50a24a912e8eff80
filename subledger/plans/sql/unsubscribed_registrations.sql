SELECT reg_id, customer_id, sp_id FROM signups g
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s JOIN tariffs t ON t.plan_id = s.plan_id WHERE s.customer_id = g.customer_id)
