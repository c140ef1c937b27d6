-- Per number of items, statistics of purchases of at least 200.
WITH agg AS (
    SELECT num_items, sum(total) AS sum_total, min(total) AS min_total, max(total) AS max_total,
           (sum(total) * 100)::HUGEINT AS cents, count(total)::HUGEINT AS n
    FROM purchases WHERE total >= 200 GROUP BY num_items)
SELECT num_items, sum_total::DECIMAL(22,2) AS sum_total,
       (sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)))::DECIMAL(38,0) * 0.000001 AS avg_total,
       min_total, max_total
FROM agg
