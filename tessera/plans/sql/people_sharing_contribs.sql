-- For each contribution of the person, the sorted names of all documents listing it.
WITH p AS (SELECT name FROM bios WHERE name.first IS NOT NULL AND name.last IS NOT NULL ORDER BY _id LIMIT 1),
me AS (SELECT b.contribs FROM bios b, p
       WHERE b.name.first = p.name.first AND b.name.last = p.name.last ORDER BY b._id DESC LIMIT 1),
mine AS (SELECT DISTINCT unnest(contribs) AS contrib FROM me),
listed AS (SELECT name, unnest(contribs) AS contrib FROM bios)
SELECT contrib,
       list(name ORDER BY name IS NOT NULL, name.first NULLS FIRST, name.last NULLS FIRST) AS people
FROM listed WHERE contrib IN (SELECT contrib FROM mine WHERE contrib IS NOT NULL)
GROUP BY contrib
