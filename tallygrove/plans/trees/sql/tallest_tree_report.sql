-- uses: tree_fields
SELECT gps, height_m, address,
       'GPS: ' || gps || ' | Hauteur (m): ' || height_m || ' | Adresse: ' || address AS report_line
FROM tree_fields
WHERE height_m IS NOT NULL
ORDER BY height_m DESC, line_id
LIMIT 1
