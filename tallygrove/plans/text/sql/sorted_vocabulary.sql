-- uses: text_pieces
SELECT word, row_number() OVER (ORDER BY lower(word), word) AS word_no,
       count(*) AS "count", count(DISTINCT file_name) AS n_files
FROM text_pieces
WHERE word <> ''
GROUP BY word
