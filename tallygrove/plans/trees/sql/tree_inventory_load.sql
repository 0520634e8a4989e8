-- uses: tree_fields
WITH judged AS (
    SELECT *, [{decimal(trim(part, ' '))} FOR part IN string_split(gps, ',')] AS degrees,
           CASE WHEN width < 8 THEN 'short' WHEN gps = 'position' THEN 'header'
                ELSE 'ok' END AS status
    FROM tree_fields
), located AS (
    SELECT *, len(degrees) = 2 AND abs(degrees[1]) <= 90 AND abs(degrees[2]) <= 180 AS on_globe
    FROM judged
)
SELECT line_id, status, nullif(f[2], '') AS tree_no, district,
       CASE WHEN on_globe THEN degrees[1] END AS lat, CASE WHEN on_globe THEN degrees[2] END AS lon,
       nullif(address, '') AS address, circumference, height_m,
       nullif(genus, '') AS genus, nullif(species, '') AS species,
       CASE WHEN regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[14] >= '0001'
            THEN TRY_CAST(f[14] AS DATE) END AS surveyed_on
FROM located
WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'
