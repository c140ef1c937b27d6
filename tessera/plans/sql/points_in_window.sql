-- Points inside the window x=2000, y=3000, height 4000, width 3000.
SELECT x, y FROM points
WHERE x BETWEEN 2000 AND 5000 AND y BETWEEN 3000 AND 7000
