-- uses: judged_movies
SELECT movie_id, title, genre, release_year, movie_length, rating
FROM judged_movies
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq, page) = 1
