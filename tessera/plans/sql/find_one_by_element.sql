-- The lowest-id document with an award given by 'ACM'.
SELECT * FROM bios WHERE len(list_filter(awards, lambda a: a.by = 'ACM')) > 0 ORDER BY _id LIMIT 1
