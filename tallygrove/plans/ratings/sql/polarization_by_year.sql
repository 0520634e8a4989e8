-- uses: rating_residuals
WITH yearly AS (
    SELECT movie_id, year(rated_at)::INTEGER AS rating_year, count(*) AS n,
           stddev_samp(resid) AS resid_std,
           1 - 2 * abs(count(*) FILTER (resid > 0) / count(*) - 0.5) AS balance,
           resid_std * balance AS controversy
    FROM rating_residuals
    WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY movie_id, rating_year
    HAVING count(*) >= 30 AND min(resid) < -0.75 AND max(resid) > 0.75
)
SELECT y.*, p.controversy AS prev_controversy
FROM yearly y LEFT JOIN yearly p ON p.movie_id = y.movie_id AND p.rating_year = y.rating_year - 1
