SELECT user_id, movie_id, rating, rated_at, user_mean, {snap(rating - user_mean)} AS resid
FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM ratings)
WHERE user_id IS NOT NULL
