-- Customers per country and the extreme purchase totals of its customers.
SELECT s.country_code, count(DISTINCT s.cust_id)::BIGINT AS num_customers,
       min(p.total) AS min_total, max(p.total) AS max_total
FROM shoppers s LEFT JOIN purchases p ON p.cust_id = s.cust_id
GROUP BY s.country_code
