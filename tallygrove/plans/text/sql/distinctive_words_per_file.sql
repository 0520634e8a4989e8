-- uses: text_pieces
WITH counts AS (
    SELECT file_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files,
           (SELECT count(DISTINCT file_name) FROM text_lines) AS all_files
    FROM text_pieces
    WHERE word <> ''
    GROUP BY file_name, word
)
SELECT file_name, (row_number() OVER places)::INTEGER AS rk, word, n AS "count", n_files, score
FROM (SELECT *, n * ln(all_files / n_files) AS score FROM counts WHERE n_files < all_files)
WINDOW places AS (PARTITION BY file_name ORDER BY round(score, 9) DESC, word)
QUALIFY rk <= 10
