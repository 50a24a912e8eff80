SELECT customer_id, year, month, count(*) AS bills, min(transaction_id) AS first_transaction_id
FROM bills GROUP BY ALL HAVING count(*) > 1
