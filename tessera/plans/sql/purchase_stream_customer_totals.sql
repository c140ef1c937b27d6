-- Final count and total per customer once every purchase has arrived.
SELECT cust_id, count(*)::BIGINT AS num_trans, coalesce(sum(total), 0)::DECIMAL(22,2) AS total_sum
FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id
