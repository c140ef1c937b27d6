-- Purchase count and summed total for every customer id on either side.
WITH t AS (
    SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum
    FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT coalesce(s.cust_id, t.cust_id) AS cust_id, s.name,
       coalesce(t.num_trans, 0)::BIGINT AS num_trans,
       coalesce(t.total_sum, 0)::DECIMAL(22,2) AS total_sum
FROM shoppers s FULL JOIN t ON s.cust_id = t.cust_id
