-- uses: movie_stats
SELECT movie_id, movie_id IN (SELECT movie_id FROM movies) AS in_catalog, coalesce(s.n, 0) AS n,
       min_resid, max_resid,
       CASE WHEN s.n IS NULL THEN 'unrated'
            WHEN s.n < 30 THEN 'too_few'
            WHEN coalesce(min_resid, 0) >= -0.75 THEN 'no_low'
            WHEN max_resid <= 0.75 THEN 'no_high'
            ELSE 'scored' END AS status
FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL)
LEFT JOIN movie_stats s USING (movie_id)
