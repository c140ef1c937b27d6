-- Purchases of at least 200 per customer.
SELECT cust_id, count(*)::BIGINT AS num_trans
FROM purchases WHERE total >= 200 AND cust_id IS NOT NULL GROUP BY cust_id
