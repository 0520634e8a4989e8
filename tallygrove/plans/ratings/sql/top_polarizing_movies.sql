-- uses: ranked_scores
SELECT place::INTEGER AS rk, movie_id, title, n, resid_std, prop_pos, balance, controversy,
       mean_resid, min_resid, max_resid, genres
FROM ranked_scores LEFT JOIN movies USING (movie_id)
WHERE place <= 25
