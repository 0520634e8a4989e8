-- uses: tree_register_merge
SELECT CASE grouping(district, genus) WHEN 0 THEN 'genus' WHEN 1 THEN 'district' ELSE 'city' END
           AS level,
       district, genus, count(*) AS n_trees, count(DISTINCT name) AS n_species,
       avg(height_m) FILTER (height_m > 0) AS mean_height,
       max(height_m) FILTER (height_m > 0) AS max_height,
       median(circumference) FILTER (circumference > 0) AS median_circumference
FROM (SELECT *, genus || ';' || species AS name FROM tree_register_merge)
GROUP BY ROLLUP (district, genus)
HAVING count(*) > 0
