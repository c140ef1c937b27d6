-- One k-means step from the given centers; empty clusters keep their position.
WITH p AS (SELECT x, y, count(*) AS w FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y),
s AS (SELECT p.x, p.y, p.w, c.cluster_id,
             row_number() OVER (PARTITION BY p.x, p.y
                                ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cluster_id) AS rn
      FROM p, centers c),
m AS (SELECT cluster_id, sum(x * w) / sum(w) AS mx, sum(y * w) / sum(w) AS my FROM s WHERE rn = 1 GROUP BY cluster_id)
SELECT c.cluster_id, coalesce(m.mx, c.x) AS x, coalesce(m.my, c.y) AS y,
       sqrt((coalesce(m.mx, c.x) - c.x) ** 2 + (coalesce(m.my, c.y) - c.y) ** 2) AS moved
FROM centers c LEFT JOIN m ON m.cluster_id = c.cluster_id
