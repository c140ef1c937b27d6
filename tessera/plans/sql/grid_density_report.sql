-- Ranked 50 densest occupied cells of the density job.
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
top AS (SELECT cell_id, density, row_number() OVER (ORDER BY CASE WHEN isinf(density) THEN density ELSE round(density, (8 - floor(log10(abs(density))))::INTEGER) END DESC, cell_id) AS rank FROM dens)
SELECT rank::INTEGER AS rank, cell_id, density FROM top WHERE rank <= 50
