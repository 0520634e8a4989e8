WITH lines AS (
    SELECT 'ratings' AS feed, * FROM rating_csv_lines
    UNION ALL
    SELECT 'movies', * FROM movie_csv_lines
)
SELECT *, line_id = min(line_id) OVER (PARTITION BY feed, file_name) AS is_header,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           CASE WHEN raw[1] = '"' THEN replace(raw[2:-3], '""', '"') ELSE raw[:-2] END
           FOR raw IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS f
FROM lines
