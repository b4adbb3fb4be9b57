-- uses: movie_facts
SELECT movie_id, title, genre, release_year, movie_length, rating, description, coalesce(people, []) AS credited,
    coalesce(links, 0) AS award_count, wins
FROM movie_facts
LEFT JOIN descriptions USING (movie_id)
LEFT JOIN (
    SELECT movie_id, list(
        {'person_id': person_id, 'full_name': coalesce(actors.full_name, directors.full_name), 'role_name': role_name}
        ORDER BY role_name IS DISTINCT FROM 'Director', person_id
    ) AS people
    FROM credits LEFT JOIN actors ON actor_id = person_id LEFT JOIN directors ON director_id = person_id
    GROUP BY movie_id
) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, count(*) AS links FROM movie_awards SEMI JOIN awards USING (award_id) GROUP BY movie_id
) USING (movie_id)
