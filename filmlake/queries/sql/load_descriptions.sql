-- uses: first_descriptions, load_movies
SELECT * FROM first_descriptions SEMI JOIN load_movies USING (movie_id)
