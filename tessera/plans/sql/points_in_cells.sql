-- Each kept point with its cell id and the cell's bounds.
WITH p AS (SELECT x, y, least(floor(x / 20), 499)::BIGINT AS c, least(floor(y / 20), 499)::BIGINT AS r
           FROM points WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000)
SELECT x, y, (499 - r) * 500 + c + 1 AS cell_id, c * 20 AS x1, c * 20 + 20 AS x2, r * 20 AS y1, r * 20 + 20 AS y2
FROM p
