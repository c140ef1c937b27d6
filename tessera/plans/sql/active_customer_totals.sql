-- Purchase count and summed total per customer id that has purchases.
WITH t AS (
    SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum
    FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT t.cust_id, s.name, t.num_trans::BIGINT AS num_trans,
       coalesce(t.total_sum, 0)::DECIMAL(22,2) AS total_sum
FROM t LEFT JOIN shoppers s ON s.cust_id = t.cust_id
