-- uses: movie_genres, polarization_scores
SELECT genre, count(*) AS n_movies, count(n) AS n_scored, coalesce(sum(n), 0)::BIGINT AS n_ratings,
       avg(controversy) AS mean_controversy, median(controversy) AS median_controversy
FROM movie_genres LEFT JOIN polarization_scores USING (movie_id)
GROUP BY genre
