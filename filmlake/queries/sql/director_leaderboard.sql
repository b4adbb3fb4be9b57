SELECT director_id, full_name, count(*) AS credit_count, count(movies.movie_id) AS movies_directed,
    sum(round(rating * 1000)) / nullif(count(rating) * 1000, 0) AS mean_rating,
    row_number() OVER (ORDER BY mean_rating DESC NULLS LAST, director_id) AS place
FROM directors
JOIN credits ON person_id = director_id
LEFT JOIN movies ON movies.movie_id = if(role_name = 'Director', credits.movie_id, NULL)
GROUP BY director_id, full_name
HAVING credit_count >= 5 AND movies_directed > 0
