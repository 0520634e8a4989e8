-- uses: polarization_scores
SELECT s.movie_id, controversy, raw_std,
       row_number() OVER (ORDER BY round(raw_std, 9) DESC, s.movie_id NULLS FIRST) AS raw_rank,
       row_number() OVER (ORDER BY round(controversy, 9) DESC, s.movie_id NULLS FIRST)
           AS score_rank,
       raw_rank - score_rank AS shift
FROM polarization_scores s
JOIN (SELECT movie_id, stddev_samp(rating) AS raw_std FROM rating_residuals GROUP BY movie_id) r
    ON s.movie_id IS NOT DISTINCT FROM r.movie_id
