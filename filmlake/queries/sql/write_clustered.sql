SELECT 'movies' AS table_name, count(*) AS total_rows, count(*) FILTER (rating >= 7) AS matching_rows FROM movies
UNION ALL SELECT 'awards', count(*), count(*) FILTER (outcome = 'Winner' AND event_name = 'BAFTA Awards') FROM awards
UNION ALL SELECT 'credits', count(*), count(*) FILTER (role_name = 'Director') FROM credits
UNION ALL SELECT 'actors', count(*), count(*) FILTER (age BETWEEN 30 AND 50) FROM actors
