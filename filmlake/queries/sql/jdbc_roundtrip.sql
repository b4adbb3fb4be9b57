SELECT table_name, count(texts) AS row_count,
    coalesce(sum(len(texts) - list_count(texts) + len(numbers) - list_count(numbers)), 0)::BIGINT AS null_values,
    coalesce(sum(list_sum([strlen(text) FOR text IN texts])), 0)::BIGINT AS text_bytes
FROM (
    SELECT 'movies' AS table_name, [movie_id, title, genre] AS texts, [release_year, movie_length, rating] AS numbers
    FROM movies
    UNION ALL SELECT 'descriptions', [movie_id, description], [] FROM descriptions
    UNION ALL SELECT 'awards', [event_name, award, outcome], [award_id] FROM awards
    UNION ALL SELECT 'movie_awards', [movie_id], [award_id] FROM movie_awards
    UNION ALL SELECT 'people', [person_id], [] FROM people
    UNION ALL SELECT 'actors', [actor_id, full_name], [age] FROM actors
    UNION ALL SELECT 'directors', [director_id, full_name], [] FROM directors
    UNION ALL SELECT 'credits', [person_id, movie_id, role_name], [] FROM credits
    UNION ALL SELECT unnest(
        ['movies', 'descriptions', 'awards', 'movie_awards', 'people', 'actors', 'directors', 'credits']
    ), NULL, NULL
)
GROUP BY table_name
