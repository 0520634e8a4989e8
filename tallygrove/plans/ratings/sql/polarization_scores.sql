-- uses: movie_stats
SELECT * FROM movie_stats WHERE n >= 30 AND min_resid < -0.75 AND max_resid > 0.75
