-- 'OOP' appended to the contribs of the first document named like the person.
WITH p AS (SELECT name FROM bios WHERE name.first IS NOT NULL AND name.last IS NOT NULL ORDER BY _id LIMIT 1),
t AS (SELECT min(b._id) AS tid FROM bios b, p WHERE b.name.first = p.name.first AND b.name.last = p.name.last)
SELECT _id, name, birth, death,
       CASE WHEN _id = (SELECT tid FROM t) THEN list_append(coalesce(contribs, []::VARCHAR[]), 'OOP')
            ELSE contribs END AS contribs,
       awards, comments
FROM bios
