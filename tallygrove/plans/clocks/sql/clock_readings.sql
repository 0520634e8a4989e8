WITH split AS (
    SELECT *, [{strip(piece)} FOR piece IN string_split(clock, ':')] AS pieces FROM clock_entries
), parsed AS (
    SELECT *, [regexp_full_match(piece, '[+-]?[0-9]+') FOR piece IN pieces] AS is_integer,
           [({integer(piece)})::HUGEINT FOR piece IN pieces] || [0, 0] AS v
    FROM split
), judged AS (
    SELECT *,
           CASE WHEN clock IS NULL OR len(pieces) <> 3 THEN 'format'
                WHEN list_contains(is_integer, false) THEN 'not_integer'
                WHEN v[1] IS NULL OR v[1] NOT BETWEEN 0 AND 23 THEN 'hour'
                WHEN v[2] IS NULL OR v[2] NOT BETWEEN 0 AND 59 THEN 'minute'
                WHEN v[3] IS NULL OR v[3] NOT BETWEEN 0 AND 59 THEN 'second' END AS error,
           CASE WHEN TRY_CAST(3600 * v[1] AS BIGINT) IS NOT NULL
                 AND TRY_CAST(60 * v[2] AS BIGINT) IS NOT NULL
                 AND TRY_CAST(3600 * v[1] + 60 * v[2] AS BIGINT) IS NOT NULL
                THEN TRY_CAST(3600 * v[1] + 60 * v[2] + v[3] AS BIGINT) END AS total
    FROM parsed
)
SELECT entry_id, device_id, sent_at, clock, error,
       CASE WHEN error IS NULL THEN total END AS seconds,
       CASE WHEN NOT list_contains(is_integer, false) THEN total END AS seconds_partial,
       CASE WHEN len(pieces) >= 3 THEN total END AS seconds_full
FROM judged
