-- uses: winning_movies_per_genre
SELECT place::INT AS place, movie_id, title FROM winning_movies_per_genre WHERE genre = 'Drama' AND place <= 10
