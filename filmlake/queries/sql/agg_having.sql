SELECT person_id, count(*) AS credit_count FROM credits GROUP BY person_id HAVING count(*) >= 5
