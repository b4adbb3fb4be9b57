SELECT release_year,
    (row_number() OVER (PARTITION BY release_year ORDER BY count(*) DESC, genre NULLS FIRST))::INT AS place,
    genre, count(*) AS number_of_movies, count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS year_share
FROM movies
WHERE rating >= 7 AND release_year IS NOT NULL
GROUP BY release_year, genre
QUALIFY place <= 3
