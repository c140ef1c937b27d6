-- Purchase count and total per customer id from the mixed customer and transaction files.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM raw_lines),
p AS (SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS f FROM l),
cust AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS cust_id, f[2] AS name, file_name, line_no
    FROM p
    WHERE starts_with(file_name, 'Customers_')
      AND NOT regexp_full_match(t, '\s*') AND f[1] <> 'cust_id' AND len(f) = 6
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[6] AS DECIMAL(12,2)) IS NOT NULL),
names AS (
    SELECT cust_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY file_name DESC, line_no DESC) AS rn
        FROM cust) WHERE rn = 1),
tx AS (
    SELECT TRY_CAST(f[2] AS BIGINT) AS cust_id, TRY_CAST(f[3] AS DECIMAL(12,2)) AS total
    FROM p
    WHERE starts_with(file_name, 'Transactions_')
      AND NOT regexp_full_match(t, '\s*') AND f[1] <> 'trans_id' AND len(f) = 5
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[3] AS DECIMAL(12,2)) IS NOT NULL
      AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL),
sums AS (SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum FROM tx GROUP BY cust_id)
SELECT coalesce(n.cust_id, s.cust_id) AS cust_id, n.name,
       coalesce(s.num_trans, 0)::BIGINT AS num_trans, coalesce(s.total_sum, 0)::DECIMAL(22,2) AS total_sum
FROM names n FULL JOIN sums s ON n.cust_id = s.cust_id
