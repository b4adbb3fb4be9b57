-- uses: actor_wins
SELECT (row_number() OVER (ORDER BY wins DESC, actor_id))::INT AS place, actor_id, full_name, wins
FROM actor_wins
WHERE age BETWEEN 30 AND 50
QUALIFY place <= 20
