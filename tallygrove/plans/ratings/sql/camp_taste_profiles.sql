-- uses: movie_genres, rating_residuals, polarization_scores
WITH members AS (
    SELECT user_id, movie_id, round(avg(resid), 9) AS opinion
    FROM rating_residuals SEMI JOIN polarization_scores USING (movie_id)
    GROUP BY user_id, movie_id
    HAVING abs(opinion) > 0.75
), tastes AS (
    SELECT members.movie_id, genre, opinion, avg(resid) AS taste
    FROM members
    JOIN rating_residuals AS other
        ON other.user_id = members.user_id AND other.movie_id <> members.movie_id
    JOIN movie_genres ON movie_genres.movie_id = other.movie_id
    GROUP BY members.movie_id, members.user_id, genre, opinion
    HAVING count(resid) >= 5
)
SELECT movie_id, genre,
       count(*) FILTER (opinion > 0) AS n_for, count(*) FILTER (opinion < 0) AS n_against,
       {snap(avg(taste) FILTER (opinion > 0))} AS taste_for,
       {snap(avg(taste) FILTER (opinion < 0))} AS taste_against,
       {snap(taste_for - taste_against)} AS gap
FROM tastes
GROUP BY movie_id, genre
HAVING n_for >= 5 AND n_against >= 5
