SELECT movie_id, genre, genre = 'Drama' AS is_exact FROM movies WHERE lower(strip_accents(genre)) = 'drama'
