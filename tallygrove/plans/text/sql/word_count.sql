-- uses: text_pieces
SELECT word, count(*) AS "count"
FROM text_pieces
GROUP BY word
