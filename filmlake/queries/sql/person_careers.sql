-- uses: movie_facts
SELECT person_id, count(movie_id) AS credit_count, count(*) FILTER (role_name = 'Director') AS movies_directed,
    min(release_year) AS first_year, max(release_year) AS last_year, avg(rating) AS mean_rating,
    coalesce(sum(wins), 0)::BIGINT AS wins,
    first(movie_id ORDER BY rating DESC, movie_id) FILTER (rating IS NOT NULL) AS best_movie_id
FROM people LEFT JOIN (SELECT * FROM credits JOIN movie_facts USING (movie_id)) USING (person_id)
GROUP BY person_id
