-- Count and total per customer over the current version of each transaction.
SELECT cust_id, count(*) AS num_trans, coalesce(sum(total), 0)::DECIMAL(22, 2) AS total_sum
FROM (SELECT *, row_number() OVER (
          PARTITION BY trans_id
          ORDER BY logged_at DESC, total DESC NULLS LAST, num_items DESC NULLS LAST,
                   cust_id DESC NULLS LAST, description DESC NULLS LAST) AS place
      FROM purchases)
WHERE place = 1 AND cust_id IS NOT NULL
GROUP BY cust_id
