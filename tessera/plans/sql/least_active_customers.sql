-- Customers tied at the lowest purchase count among those with purchases.
WITH c AS (SELECT cust_id, count(*) AS num_trans FROM purchases
           WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT c.cust_id, s.name, c.num_trans::BIGINT AS num_trans
FROM c LEFT JOIN shoppers s ON s.cust_id = c.cust_id
WHERE c.num_trans = (SELECT min(num_trans) FROM c)
