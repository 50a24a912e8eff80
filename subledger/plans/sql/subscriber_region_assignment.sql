WITH s AS (
  SELECT customer_id, city,
         CASE customer_id % 5 WHEN 0 THEN 'TX' WHEN 1 THEN 'MA' WHEN 2 THEN 'CA' WHEN 3 THEN 'NY' ELSE 'IL' END AS state
  FROM subscribers)
SELECT customer_id, state,
  CASE
    WHEN state = 'TX' AND customer_id < 10000050 THEN 'Dallas'
    WHEN state = 'TX' AND customer_id <= 10000075 THEN 'Austin'
    WHEN state = 'TX' THEN 'Houston'
    WHEN state = 'MA' AND customer_id < 10000061 THEN 'Boston'
    WHEN state = 'MA' THEN 'Cambridge'
    WHEN state = 'CA' AND customer_id < 10000027 THEN 'San Jose'
    WHEN state = 'CA' AND customer_id <= 10000082 THEN 'Los Angeles'
    WHEN state = 'CA' THEN 'San Diego'
    WHEN state = 'NY' AND customer_id < 10000061 THEN 'New York'
    WHEN state = 'NY' THEN 'Syracuse'
    WHEN state = 'IL' AND customer_id < 10000061 THEN 'Chicago'
    WHEN state = 'IL' THEN 'Rockford'
    ELSE city END AS city
FROM s
