SELECT (row_number() OVER (
        ORDER BY regexp_extract(icu_sort_key(genre, 'en'), '^((?:..)*?)01', 1) NULLS FIRST, genre
    ))::INT AS place,
    genre, avg(movie_length) AS avg_length_minutes
FROM movies
WHERE rating >= 7 AND movie_id IN (
    SELECT movie_id FROM movie_awards SEMI JOIN awards USING (award_id) GROUP BY movie_id HAVING count(*) >= 3
)
GROUP BY genre
