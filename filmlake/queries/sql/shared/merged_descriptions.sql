-- uses: first_descriptions, append_new_movies
SELECT *, false AS is_new FROM descriptions
UNION ALL
SELECT *, true
FROM first_descriptions SEMI JOIN append_new_movies USING (movie_id) ANTI JOIN descriptions USING (movie_id)
