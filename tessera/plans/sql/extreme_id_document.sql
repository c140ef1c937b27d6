-- The document with the largest id.
SELECT * FROM bios ORDER BY _id DESC LIMIT 1
