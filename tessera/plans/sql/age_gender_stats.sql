-- Extreme and mean purchase totals per age band and gender label; the mean
-- is rounded half up to 2 places with integer arithmetic on cents.
WITH labeled AS (
    SELECT cust_id,
           CASE WHEN gender IN ('Male', 'Female') THEN
               CASE WHEN age BETWEEN 10 AND 19 THEN 'Tens'
                    WHEN age BETWEEN 20 AND 29 THEN 'Twenties'
                    WHEN age BETWEEN 30 AND 39 THEN 'Thirties'
                    WHEN age BETWEEN 40 AND 49 THEN 'Forties'
                    WHEN age BETWEEN 50 AND 59 THEN 'Fifties'
                    WHEN age BETWEEN 60 AND 70 THEN 'Sixties' END || ' ' || gender
           END AS label
    FROM shoppers),
agg AS (
    SELECT l.label, min(p.total) AS min_total, max(p.total) AS max_total,
           (sum(p.total) * 100)::HUGEINT AS cents, count(p.total)::HUGEINT AS n
    FROM labeled l JOIN purchases p ON p.cust_id = l.cust_id
    WHERE l.label IS NOT NULL AND p.total IS NOT NULL
    GROUP BY l.label)
SELECT label AS age_gender, min_total, max_total,
       (sign(cents) * ((abs(cents) * 2 + n) // (2 * n)))::DECIMAL(38,0) * 0.01 AS avg_total
FROM agg
