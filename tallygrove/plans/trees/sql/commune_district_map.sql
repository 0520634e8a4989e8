-- uses: tree_fields
SELECT commune, district, lpad(district::VARCHAR, 2, '0') AS district_code, found_by,
       count(*) AS n_lines
FROM tree_fields
WHERE width >= 4
GROUP BY ALL
