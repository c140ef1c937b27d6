-- Documents with an awards field.
SELECT * FROM bios WHERE awards IS NOT NULL
