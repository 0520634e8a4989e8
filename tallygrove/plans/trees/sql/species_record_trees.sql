-- uses: tree_fields
SELECT line_id, genus, species, circumference, gps,
       count(*) OVER (PARTITION BY genus, species, circumference) AS n_tied,
       count(*) OVER (PARTITION BY genus, species) AS n_lines
FROM tree_fields
WHERE genus <> '' AND species <> '' AND circumference IS NOT NULL
QUALIFY circumference = max(circumference) OVER (PARTITION BY genus, species)
