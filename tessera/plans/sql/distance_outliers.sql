-- Brute-force distance outliers with r = 20, k = 3 over weighted distinct points.
WITH p AS (SELECT x, y, count(*) AS w FROM points
           WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y),
s AS (SELECT a.x, a.y, a.w, sum(b.w) AS near
      FROM p a JOIN p b
        ON b.x BETWEEN a.x - 20 AND a.x + 20 AND b.y BETWEEN a.y - 20 AND a.y + 20
       AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) < 400
      GROUP BY a.x, a.y, a.w)
SELECT x, y FROM (SELECT x, y, unnest(range(w)) FROM s WHERE near - 1 < 3)
