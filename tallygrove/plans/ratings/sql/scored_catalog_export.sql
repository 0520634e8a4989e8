-- uses: polarization_scores
SELECT movie_id, generate_subscripts(string_split(genres, '|'), 1)::INTEGER AS genre_no,
       unnest(string_split(genres, '|')) AS genre, title, n, controversy
FROM movies LEFT JOIN polarization_scores USING (movie_id)
