-- Airfield fields read by key from bodies that are valid JSON objects.
SELECT file_name, line_start,
       CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(body, '$.flags') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.flags') AS INTEGER) END AS flags,
       CASE WHEN json_type(body, '$.elevation') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.elevation') AS INTEGER) END AS elevation,
       CASE WHEN json_type(body, '$.kind') = 'VARCHAR' THEN json_extract_string(body, '$.kind') END AS kind,
       CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name
FROM airfield_records
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
