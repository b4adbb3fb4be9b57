SELECT movie_id, title, genre, release_year, movie_length, rating FROM movies
