-- The first 500,000 flights in load order.
SELECT * FROM flights ORDER BY record_id LIMIT 500000
