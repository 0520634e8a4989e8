WITH line_words AS (
    SELECT [word FOR word IN string_split(line, ' ') IF word <> ''] AS words FROM text_lines
), pairs AS (
    SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word FROM line_words
)
SELECT first_word, second_word, count(*) AS "count",
       count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS share
FROM pairs
WHERE second_word IS NOT NULL
GROUP BY first_word, second_word
QUALIFY count(*) >= 5
