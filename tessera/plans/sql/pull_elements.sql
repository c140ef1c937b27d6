-- Awards of 2011 removed from every document.
SELECT _id, name, birth, death, contribs,
       list_filter(awards, lambda a: a.year IS NULL OR a.year <> 2011) AS awards, comments
FROM bios
