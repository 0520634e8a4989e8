-- uses: text_pieces
SELECT word, count(*) AS "count", min(line_id) AS first_line_id
FROM text_pieces
GROUP BY word
