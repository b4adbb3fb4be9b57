-- uses: first_credits, append_new_movies, load_people
SELECT *, false AS is_new FROM credits
UNION ALL
SELECT person_id, movie_id, role_name, true
FROM first_credits
SEMI JOIN append_new_movies USING (movie_id)
SEMI JOIN (SELECT * FROM people UNION SELECT * FROM load_people) USING (person_id)
ANTI JOIN credits USING (person_id, movie_id)
