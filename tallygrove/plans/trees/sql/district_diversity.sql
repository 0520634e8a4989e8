-- uses: tree_register_merge
WITH counts AS (
    SELECT district, lower(genus) AS genus, lower(species) AS species, count(*) AS n
    FROM tree_register_merge
    WHERE district IS NOT NULL AND genus IS NOT NULL AND species IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY district) AS p,
           count(*) OVER (PARTITION BY genus, species) AS districts,
           sum(n) OVER (PARTITION BY district, genus) AS of_genus
    FROM counts
)
SELECT district, sum(n)::BIGINT AS n_trees, count(*) AS n_species, sum(-p * ln(p)) AS shannon,
       count(*) FILTER (districts = 1) AS n_exclusive,
       first(genus ORDER BY of_genus DESC, genus) AS top_genus, max(of_genus) / sum(n) AS top_share
FROM shares
GROUP BY district
