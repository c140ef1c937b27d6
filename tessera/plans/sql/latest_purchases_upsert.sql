-- Current version of each transaction: latest logged_at, ties by the other columns.
SELECT trans_id, cust_id, total, num_items, description, logged_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY trans_id
          ORDER BY logged_at DESC NULLS LAST, total DESC NULLS LAST, num_items DESC NULLS LAST,
                   cust_id DESC NULLS LAST, description DESC NULLS LAST) AS rn
      FROM purchases)
WHERE rn = 1
