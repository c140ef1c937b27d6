-- Occurrences of every word in the prose files.
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word
      FROM raw_lines WHERE starts_with(file_name, 'words_'))
WHERE word <> ''
GROUP BY word
