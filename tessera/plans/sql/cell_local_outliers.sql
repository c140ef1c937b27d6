-- Cell-local outliers with r = 20, k = 3, extent 10000, compared pair by pair within cells.
WITH p AS (
    SELECT x, y, count(*) AS w,
           floor(x / 40)::BIGINT - CASE WHEN x = 10000 THEN 1 ELSE 0 END AS cx,
           floor(y / 40)::BIGINT - CASE WHEN y = 10000 THEN 1 ELSE 0 END AS cy
    FROM points WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000 GROUP BY x, y),
s AS (SELECT a.x, a.y, a.w,
             sum(b.w) FILTER (WHERE (a.x-b.x)*(a.x-b.x) + (a.y-b.y)*(a.y-b.y) < 400) AS near,
             sum(b.w) AS total
      FROM p a JOIN p b ON a.cx = b.cx AND a.cy = b.cy
      GROUP BY a.x, a.y, a.w)
SELECT x, y FROM (SELECT x, y, unnest(range(w)) FROM s WHERE near - 1 < 3 AND total - near >= 1)
