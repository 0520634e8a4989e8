WITH counts AS (
    SELECT lang, word, count(*) AS n
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[ \r\n]')) AS word FROM documents)
    WHERE word <> ''
    GROUP BY lang, word
)
SELECT lang, (row_number() OVER places)::INTEGER AS rk, word, n AS "count",
       sum(n) OVER places / sum(n) OVER (PARTITION BY lang) AS coverage
FROM counts
WINDOW places AS (PARTITION BY lang ORDER BY n DESC, word)
QUALIFY rk <= 100
