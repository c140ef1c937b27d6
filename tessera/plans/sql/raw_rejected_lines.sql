-- Customer and transaction file lines that are neither skipped nor valid.
WITH l AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t,
           CASE WHEN starts_with(file_name, 'Customers_') THEN 'c'
                WHEN starts_with(file_name, 'Transactions_') THEN 't' END AS kind
    FROM raw_lines),
p AS (SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS f FROM l WHERE kind IS NOT NULL),
c AS (
    SELECT *,
           regexp_full_match(t, '\s*') OR f[1] = CASE kind WHEN 'c' THEN 'cust_id' ELSE 'trans_id' END AS skip,
           CASE kind
             WHEN 'c' THEN len(f) = 6
                  AND coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)
                  AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false)
                  AND coalesce(regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false)
                  AND coalesce(regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[6] AS DECIMAL(12,2)) IS NOT NULL, false)
             ELSE len(f) = 5
                  AND coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)
                  AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false)
                  AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[3] AS DECIMAL(12,2)) IS NOT NULL, false)
                  AND coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)
           END AS valid
    FROM p)
SELECT file_name, line_no, line FROM c WHERE NOT skip AND NOT valid
