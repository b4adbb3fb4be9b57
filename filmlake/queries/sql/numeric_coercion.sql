SELECT 'rating' AS column_name, movie_id AS row_id, rating::VARCHAR AS stored_text, rating AS parsed_value FROM movies
UNION ALL SELECT 'release_year', movie_id, release_year::VARCHAR, release_year FROM movies
UNION ALL SELECT 'movie_length', movie_id, movie_length::VARCHAR, movie_length FROM movies
UNION ALL SELECT 'age', actor_id, coalesce(age::VARCHAR, 'Null'), age FROM actors
