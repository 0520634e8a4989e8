SELECT user_id, movie_id, rated_at, rating, min(arrived_on) AS arrived_on, title, genres
FROM ratings LEFT JOIN movies USING (movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY ALL
