-- uses: first_credits, load_movies, load_people
SELECT person_id, movie_id, role_name
FROM first_credits SEMI JOIN load_movies USING (movie_id) SEMI JOIN load_people USING (person_id)
