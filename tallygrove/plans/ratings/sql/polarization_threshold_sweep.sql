-- uses: top_polarizing_movies
WITH settings AS (
    SELECT min_n, unnest([0.5, 0.75, 1.5, 2.5])::DOUBLE AS extreme
    FROM (SELECT unnest([10, 30, 100, 300]) AS min_n)
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY min_n, extreme
        ORDER BY controversy DESC, resid_std DESC, n DESC, movie_id NULLS FIRST
    ) AS place
    FROM settings
    LEFT JOIN movie_stats ON n >= min_n AND min_resid < -extreme AND max_resid > extreme
)
SELECT min_n, extreme, count(p.n) AS n_movies,
       max(p.movie_id) FILTER (place = 1) AS top_movie_id,
       max(p.controversy) FILTER (place = 1) AS top_controversy,
       (count(t.rk) FILTER (place <= 25 AND p.n IS NOT NULL))::INTEGER AS n_shared
FROM placed p LEFT JOIN top_polarizing_movies t ON p.movie_id IS NOT DISTINCT FROM t.movie_id
GROUP BY min_n, extreme
