-- Name, salary, count, total and fewest items per customer id on either side.
WITH t AS (
    SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum, min(num_items) AS min_items
    FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT coalesce(s.cust_id, t.cust_id) AS cust_id, s.name, s.salary,
       coalesce(t.num_trans, 0)::BIGINT AS num_trans,
       coalesce(t.total_sum, 0)::DECIMAL(22,2) AS total_sum,
       CASE WHEN t.cust_id IS NULL THEN 0 ELSE t.min_items END::INTEGER AS min_items
FROM shoppers s FULL JOIN t ON s.cust_id = t.cust_id
