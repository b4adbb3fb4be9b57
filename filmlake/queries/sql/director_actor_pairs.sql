-- uses: movie_facts
SELECT director.person_id AS director_id, actor.person_id AS actor_id, count(*) AS shared_movies,
    avg(rating) AS mean_rating, sum(wins)::BIGINT AS wins
FROM credits director JOIN credits actor USING (movie_id) JOIN movie_facts USING (movie_id)
WHERE director.role_name = 'Director' AND actor.role_name IS DISTINCT FROM 'Director'
GROUP BY ALL
HAVING count(*) >= 2
