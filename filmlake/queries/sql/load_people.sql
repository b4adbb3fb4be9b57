-- uses: load_actor_ids, load_director_ids
SELECT person_id
FROM (SELECT person_id FROM load_actor_ids UNION SELECT person_id FROM load_director_ids)
WHERE length(person_id) <= 255
