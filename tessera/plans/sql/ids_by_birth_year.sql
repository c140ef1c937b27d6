-- Sorted distinct ids per UTC birth year.
SELECT year(birth)::INTEGER AS birth_year, list_sort(list(DISTINCT _id)) AS ids
FROM bios WHERE birth IS NOT NULL GROUP BY 1
