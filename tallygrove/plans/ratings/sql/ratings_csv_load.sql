-- uses: csv_records
WITH trimmed AS (
    SELECT line_id, [trim(cell, ' ') FOR cell IN f] AS v
    FROM csv_records
    WHERE feed = 'ratings' AND NOT is_header AND line <> ''
), typed AS (
    SELECT *, {integer(v[1])} AS user_id, {integer(v[2])} AS movie_id,
           {decimal(v[3])} AS rating, {integer(v[4])} AS epoch
    FROM trimmed
), judged AS (
    SELECT *,
           CASE WHEN v IS NULL OR len(v) <> 4 THEN 'format'
                WHEN (v[1] <> '' AND user_id IS NULL) OR (v[2] <> '' AND movie_id IS NULL)
                  OR (v[3] <> '' AND rating IS NULL) OR (v[4] <> '' AND epoch IS NULL) THEN 'value'
                ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, status, user_id, movie_id, rating, epoch FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'
