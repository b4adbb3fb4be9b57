-- uses: first_persons, load_director_ids
SELECT person_id AS director_id, full_name FROM first_persons SEMI JOIN load_director_ids USING (person_id)
