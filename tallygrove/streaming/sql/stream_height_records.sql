-- uses: tree_fields
SELECT line_id, district, height_m, max(height_m) OVER earlier AS previous_height, gps, address
FROM tree_fields
WHERE district IS NOT NULL AND height_m IS NOT NULL
WINDOW earlier AS (
    PARTITION BY district ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY previous_height IS NULL OR height_m > previous_height
