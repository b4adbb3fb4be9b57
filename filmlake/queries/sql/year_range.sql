SELECT release_year, count(movie_id) AS stored_movies
FROM (SELECT range::INT AS release_year FROM range(2010, 2022)) LEFT JOIN movies USING (release_year)
GROUP BY release_year
