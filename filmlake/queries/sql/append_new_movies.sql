-- uses: load_movies
SELECT *, false AS is_new FROM movies
UNION ALL
SELECT *, true FROM load_movies ANTI JOIN movies USING (movie_id)
