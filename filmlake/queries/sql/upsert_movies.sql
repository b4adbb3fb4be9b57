-- uses: judged_movies
WITH latest AS (
    SELECT movie_id, title, genre, release_year, movie_length, rating
    FROM judged_movies
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC, page DESC) = 1
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * FROM movies
)
SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'updated', 'inserted') AS change_type FROM changed
UNION ALL
SELECT *, 'unchanged' FROM movies ANTI JOIN changed USING (movie_id)
