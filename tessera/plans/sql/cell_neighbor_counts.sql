-- Count of each in-grid neighbor of every occupied cell.
WITH counts AS (
    SELECT ((499 - least(floor(y / 20), 499)) * 500 + least(floor(x / 20), 499) + 1)::BIGINT AS cell_id,
           count(*) AS n
    FROM points WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000 GROUP BY 1),
steps(position, dr, dc) AS (VALUES (1, 0, -1), (2, 0, 1), (3, -1, 0), (4, 1, 0),
                                   (5, -1, -1), (6, -1, 1), (7, 1, -1), (8, 1, 1)),
nb AS (SELECT c.cell_id, s.position, (c.cell_id - 1) // 500 + s.dr AS rr, (c.cell_id - 1) % 500 + s.dc AS cc
       FROM counts c, steps s)
SELECT nb.cell_id, nb.position::INTEGER AS position, (rr * 500 + cc + 1)::BIGINT AS neighbor_id,
       coalesce(counts.n, 0)::BIGINT AS count
FROM nb LEFT JOIN counts ON counts.cell_id = nb.rr * 500 + nb.cc + 1
WHERE rr BETWEEN 0 AND 499 AND cc BETWEEN 0 AND 499
