-- Each distinct purchase row once.
SELECT DISTINCT trans_id, cust_id, total, num_items, description, logged_at FROM purchases
