SELECT (row_number() OVER (ORDER BY count(*) DESC, person_id))::INT AS place, person_id, count(*) AS credit_count
FROM credits
GROUP BY person_id
QUALIFY place <= 5
