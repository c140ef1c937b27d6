-- Valid transaction lines of Transactions_* files, typed.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t
    FROM raw_lines WHERE starts_with(file_name, 'Transactions_')),
p AS (SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS f FROM l)
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS trans_id, TRY_CAST(f[2] AS BIGINT) AS cust_id,
       TRY_CAST(f[3] AS DECIMAL(12,2)) AS total, TRY_CAST(f[4] AS INTEGER) AS num_items,
       f[5] AS description
FROM p
WHERE NOT regexp_full_match(t, '\s*') AND f[1] <> 'trans_id' AND len(f) = 5
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[3] AS DECIMAL(12,2)) IS NOT NULL
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
