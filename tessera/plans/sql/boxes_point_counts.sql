-- Points covered by each distinct box id, zero included.
WITH b AS (SELECT DISTINCT rect_id, x, y, height, width FROM boxes),
c AS (SELECT b.rect_id, count(*) AS n FROM b JOIN points p
        ON p.x BETWEEN b.x AND b.x + b.width AND p.y BETWEEN b.y AND b.y + b.height
      GROUP BY b.rect_id)
SELECT i.rect_id, coalesce(c.n, 0)::BIGINT AS num_points
FROM (SELECT DISTINCT rect_id FROM boxes) i LEFT JOIN c ON c.rect_id = i.rect_id
