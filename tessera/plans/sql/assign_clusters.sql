-- Nearest given center of every point with both coordinates, ties to the lowest id.
WITH p AS (SELECT x, y, count(*) AS w FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y),
s AS (SELECT p.x, p.y, p.w, c.cluster_id,
             row_number() OVER (PARTITION BY p.x, p.y
                                ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cluster_id) AS rn
      FROM p, centers c)
SELECT x, y, cluster_id FROM (SELECT x, y, cluster_id, unnest(range(w)) FROM s WHERE rn = 1)
