-- uses: ranked_scores
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY place))::INTEGER AS rk,
       movie_id, title, n, resid_std, balance, controversy
FROM ranked_scores
LEFT JOIN (SELECT *, unnest(string_split(genres, '|')) AS genre FROM movies) USING (movie_id)
QUALIFY rk <= 5
