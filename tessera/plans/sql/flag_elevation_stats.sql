-- Records and elevation extremes per airfield flag value.
WITH r AS (
    SELECT CASE WHEN json_type(body, '$.flags') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.flags') AS INTEGER) END AS flags,
           CASE WHEN json_type(body, '$.elevation') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.elevation') AS INTEGER) END AS elevation
    FROM airfield_records WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT flags, count(*)::BIGINT AS num_records, max(elevation) AS max_elevation, min(elevation) AS min_elevation
FROM r GROUP BY flags
