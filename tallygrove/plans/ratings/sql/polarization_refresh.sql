-- uses: polarization_scores
WITH centered AS (
    SELECT movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS resid
    FROM ratings
    WHERE user_id IS NOT NULL AND arrived_on < DATE '2024-10-01'
), earlier AS (
    SELECT movie_id, count(*) AS n,
           stddev_samp(resid) * (1 - 2 * abs(count(*) FILTER (resid > 1e-9) / count(*) - 0.5))
               AS controversy
    FROM centered
    GROUP BY movie_id
    HAVING count(*) >= 30 AND min(resid) < -0.75 AND max(resid) > 0.75
)
SELECT coalesce(e.movie_id, s.movie_id) AS movie_id,
       CASE WHEN e.n IS NULL THEN 'entered' WHEN s.n IS NULL THEN 'left'
            ELSE 'stayed' END AS change,
       e.n AS old_n, e.controversy AS old_controversy,
       s.n AS new_n, s.controversy AS new_controversy
FROM earlier e FULL JOIN polarization_scores s ON e.movie_id IS NOT DISTINCT FROM s.movie_id
