-- uses: tree_register_merge
SELECT genus,
       (row_number() OVER (PARTITION BY genus ORDER BY height_m DESC, line_id))::INTEGER AS rk,
       tree_no, species, height_m, district, address
FROM tree_register_merge
WHERE genus IS NOT NULL AND height_m IS NOT NULL
QUALIFY rk <= 5
