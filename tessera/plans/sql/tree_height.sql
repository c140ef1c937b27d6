-- Levels under each root.
WITH RECURSIVE t(root, node, level) AS (
    SELECT id, id, 1 FROM category_parents WHERE parent IS NULL
    UNION ALL
    SELECT t.root, c.id, t.level + 1 FROM t JOIN category_parents c ON c.parent = t.node)
SELECT root, max(level)::INTEGER AS height FROM t GROUP BY root
