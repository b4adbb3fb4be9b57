SELECT genre, avg(movie_length) AS avg_length_minutes FROM movies GROUP BY genre
