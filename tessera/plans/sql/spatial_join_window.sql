-- Point-in-box pairs for boxes wholly inside and points inside the window.
WITH b AS (SELECT * FROM boxes
           WHERE x >= 2000 AND x + width <= 5000 AND y >= 3000 AND y + height <= 7000),
p AS (SELECT * FROM points WHERE x BETWEEN 2000 AND 5000 AND y BETWEEN 3000 AND 7000)
SELECT b.rect_id, p.x, p.y
FROM b JOIN p ON p.x BETWEEN b.x AND b.x + b.width AND p.y BETWEEN b.y AND b.y + b.height
