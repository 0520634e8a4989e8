-- uses: movie_genres, rating_residuals
SELECT user_id, genre, count(*) AS n, {snap(avg(resid))} AS affinity,
       count(*) FILTER (resid > 0) / count(*) AS share_above
FROM rating_residuals JOIN movie_genres USING (movie_id)
WHERE resid IS NOT NULL
GROUP BY user_id, genre
HAVING count(*) >= 5
