-- Prose lines containing 'a' and containing 'b'.
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a'))::BIGINT AS num_lines
FROM raw_lines WHERE starts_with(file_name, 'words_')
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(line, 'b'))::BIGINT
FROM raw_lines WHERE starts_with(file_name, 'words_')
