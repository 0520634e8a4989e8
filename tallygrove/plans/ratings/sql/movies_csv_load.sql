-- uses: csv_records
WITH typed AS (
    SELECT line_id, f, CASE WHEN len(f) = 3 THEN {integer(trim(f[1], ' '))} END AS movie_id
    FROM csv_records
    WHERE feed = 'movies' AND NOT is_header AND line <> ''
)
SELECT line_id,
       CASE WHEN f IS NULL OR len(f) <> 3 THEN 'format'
            WHEN movie_id IS NULL THEN 'value'
            WHEN line_id > min(line_id) OVER (PARTITION BY movie_id) THEN 'repeat'
            ELSE 'ok' END AS status,
       movie_id,
       CASE WHEN movie_id IS NOT NULL THEN nullif(f[2], '') END AS title,
       CASE WHEN movie_id IS NOT NULL THEN nullif(f[3], '') END AS genres
FROM typed
