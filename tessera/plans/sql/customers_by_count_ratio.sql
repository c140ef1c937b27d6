-- Customers with more than five times as many purchases >= 200 as purchases < 600.
WITH c AS (
    SELECT cust_id, count(*) FILTER (WHERE total >= 200) AS c1,
           count(*) FILTER (WHERE total < 600) AS c2
    FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT cust_id FROM c WHERE c2 > 0 AND c1 > 5 * c2
