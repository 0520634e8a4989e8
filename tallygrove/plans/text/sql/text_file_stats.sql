-- uses: text_pieces
WITH by_line AS (
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (line = '') AS n_empty_lines,
           max(length(line))::INTEGER AS longest_line
    FROM text_lines
    GROUP BY file_name
), by_word AS (
    SELECT file_name, count(*) FILTER (word <> '') AS n_words,
           count(*) FILTER (word = '') AS n_empty_pieces,
           count(DISTINCT word) FILTER (word <> '') AS n_distinct,
           count(*) FILTER (word <> '' AND occurrences = 1) AS n_once
    FROM (SELECT *, count(*) OVER (PARTITION BY file_name, word) AS occurrences FROM text_pieces)
    GROUP BY file_name
)
SELECT file_name, n_lines, n_empty_lines, n_words, n_empty_pieces, n_distinct, n_once, longest_line
FROM by_line JOIN by_word USING (file_name)
