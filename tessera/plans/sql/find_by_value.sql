-- Documents named exactly like the first fully named document.
WITH p AS (SELECT name FROM bios WHERE name.first IS NOT NULL AND name.last IS NOT NULL ORDER BY _id LIMIT 1)
SELECT b.* FROM bios b, p WHERE b.name.first = p.name.first AND b.name.last = p.name.last
