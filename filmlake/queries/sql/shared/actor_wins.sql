-- uses: movie_wins
SELECT actor_id, full_name, age, sum(wins)::BIGINT AS wins
FROM actors JOIN credits ON person_id = actor_id JOIN movie_wins USING (movie_id)
GROUP BY ALL
HAVING sum(wins) >= 3
