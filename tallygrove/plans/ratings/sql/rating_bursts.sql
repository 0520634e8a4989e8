WITH busy AS (
    SELECT movie_id, rated_at::DATE AS rated_on, count(*) AS n, avg(rating) AS mean_rating
    FROM ratings
    WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT b.movie_id, rated_on, n, count(r.movie_id) AS prior_n, mean_rating, avg(rating) AS prior_mean
FROM busy b
LEFT JOIN ratings r ON r.movie_id = b.movie_id AND rated_on - rated_at::DATE BETWEEN 1 AND 28
GROUP BY b.movie_id, rated_on, n, mean_rating
HAVING 28 * n >= 10 * prior_n
