SELECT a.movie_id, (row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id))::INT AS place,
    b.movie_id AS related_movie_id, count(*) AS shared_people
FROM credits a JOIN credits b ON a.person_id = b.person_id AND a.movie_id != b.movie_id
GROUP BY a.movie_id, b.movie_id
HAVING count(*) >= 2
QUALIFY place <= 5
