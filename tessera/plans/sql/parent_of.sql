-- The rows whose child list holds each row.
SELECT DISTINCT l.child AS id, l.id AS parent
FROM (SELECT id, unnest(children) AS child FROM category_children) l
WHERE l.child IN (SELECT id FROM category_children)
