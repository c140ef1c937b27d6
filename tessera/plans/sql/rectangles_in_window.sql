-- Boxes wholly inside the window x=2000, y=3000, height 4000, width 3000.
SELECT rect_id, x, y, height, width FROM boxes
WHERE x >= 2000 AND x + width <= 5000 AND y >= 3000 AND y + height <= 7000
