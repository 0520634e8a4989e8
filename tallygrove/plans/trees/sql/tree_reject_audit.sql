-- uses: tree_fields
WITH outcomes AS (
    SELECT file_name, line_id, unnest(['tallest', 'thickest', 'species']) AS report, unnest([
        CASE WHEN width < 9 THEN 'short' WHEN f[9] = '' THEN 'blank'
             WHEN height_m IS NULL THEN 'not_number' ELSE 'used' END,
        CASE WHEN width < 8 THEN 'short' WHEN district IS NULL THEN 'no_district'
             WHEN f[8] = '' THEN 'blank'
             WHEN circumference IS NULL THEN 'not_number' ELSE 'used' END,
        CASE WHEN width < 13 THEN 'short'
             WHEN genus = '' OR species = '' THEN 'blank' ELSE 'used' END
    ]) AS outcome
    FROM tree_fields
)
SELECT file_name, report, outcome, count(*) AS n_lines, min(line_id) AS first_line_id
FROM outcomes
GROUP BY ALL
