-- uses: tree_fields
SELECT district, gps, circumference
FROM tree_fields
WHERE district IS NOT NULL
QUALIFY circumference = max(circumference) OVER (PARTITION BY district)
