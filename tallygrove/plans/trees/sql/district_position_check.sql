-- uses: tree_neighbours
SELECT tree_no, district, other_district AS likely_district,
       (sum(count(*)) OVER (PARTITION BY tree_no))::BIGINT AS n_neighbours, count(*) AS n_agreeing
FROM tree_neighbours
WHERE district IS NOT NULL AND other_district IS NOT NULL
GROUP BY tree_no, district, other_district
QUALIFY other_district <> district AND n_neighbours >= 5 AND 3 * n_agreeing > 2 * n_neighbours
