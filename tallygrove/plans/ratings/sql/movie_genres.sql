SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
