-- Country codes with more than 5000 or fewer than 2000 customers.
SELECT country_code, count(*)::BIGINT AS num_customers
FROM shoppers GROUP BY country_code
HAVING count(*) > 5000 OR count(*) < 2000
