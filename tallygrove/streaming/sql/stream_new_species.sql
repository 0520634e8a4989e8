-- uses: tree_fields
SELECT genus, species, line_id, file_name,
       line_id = min(line_id) OVER (PARTITION BY genus) AS new_genus
FROM tree_fields
WHERE genus <> '' AND species <> ''
QUALIFY line_id = min(line_id) OVER (PARTITION BY genus, species)
