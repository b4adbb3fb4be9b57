SELECT (row_number() OVER (ORDER BY count(*) DESC, genre NULLS FIRST))::INT AS place, genre,
    count(*) AS number_of_movies
FROM movies
WHERE release_year >= 2017 AND rating >= 7
GROUP BY genre
QUALIFY place <= 3
