SELECT title AS movie_name, movie_length AS length_minutes FROM movies
