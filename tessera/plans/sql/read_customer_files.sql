-- Valid customer lines of Customers_* files, typed.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t
    FROM raw_lines WHERE starts_with(file_name, 'Customers_')),
p AS (SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS f FROM l)
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS cust_id, f[2] AS name,
       TRY_CAST(f[3] AS INTEGER) AS age, f[4] AS gender,
       TRY_CAST(f[5] AS INTEGER) AS country_code, TRY_CAST(f[6] AS DECIMAL(12,2)) AS salary
FROM p
WHERE NOT regexp_full_match(t, '\s*') AND f[1] <> 'cust_id' AND len(f) = 6
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[6] AS DECIMAL(12,2)) IS NOT NULL
