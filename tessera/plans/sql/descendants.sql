-- Every row below each row along child lists.
WITH RECURSIVE edges AS (
    SELECT DISTINCT l.id AS parent, l.child
    FROM (SELECT id, unnest(children) AS child FROM category_children) l
    WHERE l.child IN (SELECT id FROM category_children)),
d(start, node) AS (
    SELECT parent, child FROM edges
    UNION
    SELECT d.start, e.child FROM d JOIN edges e ON e.parent = d.node)
SELECT start, node AS descendant FROM d WHERE start <> node
