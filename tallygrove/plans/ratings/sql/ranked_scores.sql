-- uses: polarization_scores
SELECT *,
       row_number() OVER (ORDER BY controversy DESC, resid_std DESC, n DESC, movie_id NULLS FIRST)
           AS place
FROM polarization_scores
