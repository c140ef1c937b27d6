-- Names with at least two awards in 2001.
SELECT name, count(*)::BIGINT AS count
FROM (SELECT name, unnest(awards) AS a FROM bios) WHERE a.year = 2001
GROUP BY name HAVING count(*) >= 2
