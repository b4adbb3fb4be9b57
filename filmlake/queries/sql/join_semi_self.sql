SELECT * FROM credits QUALIFY role_name = 'Director' AND count(*) OVER (PARTITION BY person_id) >= 5
