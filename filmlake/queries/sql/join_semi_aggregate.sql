-- uses: movie_wins
SELECT * FROM movies WHERE movie_id IN (SELECT movie_id FROM movie_wins WHERE wins >= 3)
