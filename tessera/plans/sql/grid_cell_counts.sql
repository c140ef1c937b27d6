-- Points per occupied cell of the 500 x 500 grid of side 20.
SELECT ((499 - least(floor(y / 20), 499)) * 500 + least(floor(x / 20), 499) + 1)::BIGINT AS cell_id,
       count(*)::BIGINT AS count
FROM points WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000
GROUP BY 1
