SELECT 'descriptions_to_movies' AS check_name, count(*) AS checked_rows,
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS failed_rows FROM descriptions
UNION ALL SELECT 'credits_to_movies', count(*),
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) FROM credits
UNION ALL SELECT 'movie_awards_to_movies', count(*),
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) FROM movie_awards
UNION ALL SELECT 'movies_to_descriptions', count(*),
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM descriptions)) FROM movies
UNION ALL SELECT 'movie_awards_to_awards', count(*),
    count(*) FILTER (award_id NOT IN (SELECT award_id FROM awards)) FROM movie_awards
UNION ALL SELECT 'credits_to_people', count(*),
    count(*) FILTER (person_id NOT IN (SELECT person_id FROM people)) FROM credits
UNION ALL SELECT 'actors_to_people', count(*),
    count(*) FILTER (actor_id NOT IN (SELECT person_id FROM people)) FROM actors
UNION ALL SELECT 'directors_to_people', count(*),
    count(*) FILTER (director_id NOT IN (SELECT person_id FROM people)) FROM directors
UNION ALL SELECT 'people_to_credits', count(*),
    count(*) FILTER (person_id NOT IN (SELECT person_id FROM credits)) FROM people
UNION ALL SELECT 'directors_to_credits', count(*),
    count(*) FILTER (director_id NOT IN (SELECT person_id FROM credits WHERE role_name = 'Director')) FROM directors
