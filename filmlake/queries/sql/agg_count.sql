SELECT genre, count(*) AS number_of_movies FROM movies GROUP BY genre
