-- Every ancestor with the fewest links, by a bounded recursive walk.
WITH RECURSIVE edges AS (
    SELECT c.id, c.parent FROM category_parents c
    WHERE c.parent IN (SELECT id FROM category_parents)),
w(start, node, level) AS (
    SELECT id, parent, 1 FROM edges
    UNION ALL
    SELECT w.start, e.parent, w.level + 1 FROM w JOIN edges e ON e.id = w.node WHERE w.level < 300)
SELECT start, node AS ancestor, min(level)::INTEGER AS level FROM w GROUP BY start, node
