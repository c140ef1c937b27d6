-- Age band and gender label of every customer.
SELECT cust_id,
       CASE WHEN gender IN ('Male', 'Female') THEN
           CASE WHEN age BETWEEN 10 AND 19 THEN 'Tens'
                WHEN age BETWEEN 20 AND 29 THEN 'Twenties'
                WHEN age BETWEEN 30 AND 39 THEN 'Thirties'
                WHEN age BETWEEN 40 AND 49 THEN 'Forties'
                WHEN age BETWEEN 50 AND 59 THEN 'Fifties'
                WHEN age BETWEEN 60 AND 70 THEN 'Sixties' END || ' ' || gender
       END AS age_gender
FROM shoppers
