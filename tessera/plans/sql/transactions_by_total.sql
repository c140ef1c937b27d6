-- Purchases of at least 200.
SELECT trans_id, cust_id, total, num_items, description, logged_at
FROM purchases WHERE total >= 200
