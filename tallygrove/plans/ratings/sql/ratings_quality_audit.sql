WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at ORDER BY arrived_on)
               AS copy_no
    FROM ratings
)
SELECT date_trunc('month', arrived_on)::DATE AS month_start, count(*) AS n_rows,
       count(*) - count(user_id) AS n_null_user, count(*) - count(r.movie_id) AS n_null_movie,
       count(*) - count(rating) AS n_null_rating, count(*) - count(rated_at) AS n_null_time,
       count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS n_off_scale,
       count(r.movie_id) - count(m.movie_id) AS n_unknown_movie,
       count(*) FILTER (arrived_on - rated_at::DATE > 7) AS n_late,
       count(*) FILTER (copy_no > 1) AS n_repeats
FROM numbered r LEFT JOIN movies m ON r.movie_id = m.movie_id
GROUP BY ALL
