-- Ratio test of the amount-threshold workflow over valid transaction file lines.
WITH l AS (
    SELECT regexp_replace(line, '\r$', '') AS t FROM raw_lines
    WHERE starts_with(file_name, 'Transactions_')),
p AS (SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS f FROM l),
tx AS (
    SELECT TRY_CAST(f[2] AS BIGINT) AS cust_id, TRY_CAST(f[3] AS DECIMAL(12,2)) AS total
    FROM p
    WHERE NOT regexp_full_match(t, '\s*') AND f[1] <> 'trans_id' AND len(f) = 5
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[3] AS DECIMAL(12,2)) IS NOT NULL
      AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL),
c AS (SELECT cust_id, count(*) FILTER (WHERE total >= 200) AS c1,
             count(*) FILTER (WHERE total < 600) AS c2 FROM tx GROUP BY cust_id)
SELECT cust_id FROM c WHERE c2 > 0 AND c1 > 5 * c2
