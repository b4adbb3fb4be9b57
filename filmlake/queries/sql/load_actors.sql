-- uses: first_persons, load_actor_ids
SELECT person_id AS actor_id, full_name,
    CASE WHEN regexp_full_match(left(birth_date, 4), '[0-9]{2,4}') THEN 2022 - left(birth_date, 4)::INT END AS age
FROM first_persons SEMI JOIN load_actor_ids USING (person_id)
