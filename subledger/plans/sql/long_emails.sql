SELECT customer_id, email, CAST(length(email) AS INTEGER) AS email_length FROM subscribers WHERE length(email) > 30
