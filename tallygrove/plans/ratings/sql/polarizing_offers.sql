-- uses: movie_genres, top_polarizing_movies
WITH related AS (
    SELECT DISTINCT t.movie_id AS candidate, other.movie_id
    FROM top_polarizing_movies t
    JOIN movie_genres own ON own.movie_id = t.movie_id
    JOIN movie_genres other ON other.genre = own.genre
), tastes AS (
    SELECT user_id, candidate AS movie_id, count(*) AS n, {snap(avg(resid))} AS affinity
    FROM rating_residuals r JOIN related ON r.movie_id = related.movie_id
    WHERE resid IS NOT NULL
    GROUP BY user_id, candidate
    HAVING count(*) >= 20
)
SELECT *, CASE WHEN round(affinity, 9) > 0.25 THEN 'offer'
               WHEN round(affinity, 9) < -0.25 THEN 'avoid' ELSE 'neutral' END AS advice
FROM tastes ANTI JOIN ratings USING (user_id, movie_id)
