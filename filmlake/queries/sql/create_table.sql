SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL
SELECT unnest(['descriptions', 'awards', 'movie_awards', 'people', 'actors', 'directors', 'credits']), 0
