-- uses: movie_wins
SELECT movie_id FROM movie_wins
