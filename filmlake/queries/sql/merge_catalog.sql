-- uses: append_new_movies, merged_descriptions, merge_awards, merge_movie_awards, merge_credits
-- uses: load_people, load_actors, load_directors
SELECT table_name, count(*) FILTER (NOT is_new) AS stored_rows, count(*) FILTER (is_new) AS added_rows,
    count(is_new) AS total_rows, 0::BIGINT AS added_again
FROM (
    SELECT 'movies' AS table_name, is_new FROM append_new_movies
    UNION ALL SELECT 'descriptions', is_new FROM merged_descriptions
    UNION ALL SELECT 'awards', is_new FROM merge_awards
    UNION ALL SELECT 'movie_awards', false FROM movie_awards
    UNION ALL SELECT 'movie_awards', true FROM merge_movie_awards WHERE is_new
    UNION ALL SELECT 'credits', is_new FROM merge_credits
    UNION ALL SELECT 'people', people.person_id IS NULL FROM people FULL JOIN load_people USING (person_id)
    UNION ALL SELECT 'actors', actors.actor_id IS NULL FROM actors FULL JOIN load_actors USING (actor_id)
    UNION ALL SELECT 'directors', directors.director_id IS NULL
    FROM directors FULL JOIN load_directors USING (director_id)
    UNION ALL SELECT unnest(
        ['movies', 'descriptions', 'awards', 'movie_awards', 'credits', 'people', 'actors', 'directors']
    ), NULL
)
GROUP BY table_name
