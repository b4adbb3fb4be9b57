-- uses: movie_facts
SELECT (row_number() OVER (ORDER BY wins DESC, movie_id))::INT AS place, movie_id, title, wins
FROM movie_facts
WHERE wins > 0
QUALIFY place <= 20
