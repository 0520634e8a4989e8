-- uses: polarization_scores
WITH opinions AS (
    SELECT user_id, movie_id, avg(resid) AS opinion
    FROM rating_residuals SEMI JOIN polarization_scores USING (movie_id)
    WHERE resid IS NOT NULL
    GROUP BY user_id, movie_id
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_users,
           {snap(corr(a.opinion, b.opinion))} AS correlation
    FROM opinions a JOIN opinions b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING count(*) >= 20 AND stddev_samp(a.opinion) > 1e-6 AND stddev_samp(b.opinion) > 1e-6
)
SELECT movie_id, (row_number() OVER places)::INTEGER AS rk, other_id, n_users, correlation
FROM pairs
WINDOW places AS (PARTITION BY movie_id ORDER BY round(correlation, 9) DESC, other_id)
QUALIFY rk <= 10
