-- uses: top_polarizing_movies
SELECT rk, movie_id, title, n, resid_std, balance, controversy FROM top_polarizing_movies
