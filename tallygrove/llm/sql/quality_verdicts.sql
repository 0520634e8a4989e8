WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^ \t-\r]')] AS lines
    FROM documents
),
places AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
windows AS (
    SELECT row_no, place, word,
        lead(word) OVER onward AS second, lead(word, 2) OVER onward AS third
    FROM places
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, place
    FROM windows
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, word, second, third) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM repeated, range(3) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words
        AND 10 * n_symbols <= n_words
        AND 2 * n_dup_lines <= len(lines)
        AND 2 * length(regexp_replace(body, '[^\pL\pM]', '', 'g')) >= word_chars
        AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars AS kept
FROM texts LEFT JOIN covered USING (row_no)
