SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS user_mean,
       stddev_samp(rating) AS rating_std, min(rating) AS min_rating, max(rating) AS max_rating,
       count(*) FILTER (rating - (SELECT avg(rating) FROM ratings) > 1e-9) / count(*) AS share_above
FROM ratings
WHERE user_id IS NOT NULL
GROUP BY user_id
