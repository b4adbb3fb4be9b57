SELECT actor_id AS person_id FROM actors UNION SELECT director_id FROM directors
