-- uses: tree_fields
WITH genera AS (
    SELECT genus, list(species ORDER BY lower(species), species) AS species_list
    FROM (SELECT DISTINCT genus, species FROM tree_fields WHERE genus <> '' AND species <> '')
    GROUP BY genus
)
SELECT genus, (row_number() OVER (ORDER BY lower(genus), genus))::INTEGER AS line_no, species_list,
       genus || ': ' || array_to_string(species_list, ', ') AS report_line
FROM genera
