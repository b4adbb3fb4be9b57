SELECT director_id, full_name, movie_id, title, rating
FROM directors JOIN credits ON person_id = director_id JOIN movies USING (movie_id)
WHERE role_name = 'Director'
