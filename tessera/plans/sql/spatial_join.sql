-- Brute-force point-in-box pairs, edges included.
SELECT b.rect_id, p.x, p.y
FROM boxes b JOIN points p
  ON p.x BETWEEN b.x AND b.x + b.width AND p.y BETWEEN b.y AND b.y + b.height
