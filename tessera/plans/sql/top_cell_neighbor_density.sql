-- Density of each in-grid neighbor of the 50 densest cells.
WITH counts AS (
    SELECT ((499 - least(floor(y / 20), 499)) * 500 + least(floor(x / 20), 499) + 1)::BIGINT AS cell_id,
           count(*) AS n
    FROM points WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000 GROUP BY 1),
steps(dr, dc) AS (VALUES (0, -1), (0, 1), (-1, 0), (1, 0), (-1, -1), (-1, 1), (1, -1), (1, 1)),
nb AS (SELECT c.cell_id, c.n, (c.cell_id - 1) // 500 + s.dr AS rr, (c.cell_id - 1) % 500 + s.dc AS cc
       FROM counts c, steps s),
agg AS (SELECT nb.cell_id, any_value(nb.n) AS n, count(*) AS nn, sum(coalesce(o.n, 0)) AS total
        FROM nb LEFT JOIN counts o ON o.cell_id = nb.rr * 500 + nb.cc + 1
        WHERE rr BETWEEN 0 AND 499 AND cc BETWEEN 0 AND 499
        GROUP BY nb.cell_id),
dens AS (SELECT cell_id, CASE WHEN total > 0 THEN n / (total / nn) ELSE 'Infinity'::DOUBLE END AS density FROM agg),
top AS (SELECT cell_id, density, row_number() OVER (ORDER BY CASE WHEN isinf(density) THEN density ELSE round(density, (8 - floor(log10(abs(density))))::INTEGER) END DESC, cell_id) AS rank FROM dens),
steps2(position, dr, dc) AS (VALUES (1, 0, -1), (2, 0, 1), (3, -1, 0), (4, 1, 0),
                                    (5, -1, -1), (6, -1, 1), (7, 1, -1), (8, 1, 1)),
tn AS (SELECT t.cell_id, s.position, (t.cell_id - 1) // 500 + s.dr AS rr, (t.cell_id - 1) % 500 + s.dc AS cc
       FROM top t, steps2 s WHERE t.rank <= 50),
tn2 AS (SELECT cell_id, position, rr * 500 + cc + 1 AS neighbor_id, rr, cc FROM tn
        WHERE rr BETWEEN 0 AND 499 AND cc BETWEEN 0 AND 499),
nn AS (SELECT tn2.neighbor_id, s.dr, s.dc FROM (SELECT DISTINCT neighbor_id, rr, cc FROM tn2) tn2, steps2 s
       WHERE tn2.rr + s.dr BETWEEN 0 AND 499 AND tn2.cc + s.dc BETWEEN 0 AND 499),
nd AS (SELECT nn.neighbor_id, count(*) AS k, sum(coalesce(o.n, 0)) AS total
       FROM nn LEFT JOIN counts o
         ON o.cell_id = ((nn.neighbor_id - 1) // 500 + nn.dr) * 500 + (nn.neighbor_id - 1) % 500 + nn.dc + 1
       GROUP BY nn.neighbor_id)
SELECT tn2.cell_id, tn2.position::INTEGER AS position, tn2.neighbor_id::BIGINT AS neighbor_id,
       CASE WHEN nd.total > 0 THEN coalesce(c.n, 0) / (nd.total / nd.k)
            WHEN coalesce(c.n, 0) > 0 THEN 'Infinity'::DOUBLE END AS neighbor_density
FROM tn2 JOIN nd ON nd.neighbor_id = tn2.neighbor_id LEFT JOIN counts c ON c.cell_id = tn2.neighbor_id
