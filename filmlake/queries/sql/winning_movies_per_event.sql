SELECT event_name, (row_number() OVER (PARTITION BY event_name ORDER BY count(*) DESC, movie_id))::INT AS place,
    movie_id, title AS movie_name, count(*) AS wins
FROM movie_awards JOIN awards USING (award_id) JOIN movies USING (movie_id)
WHERE outcome = 'Winner' AND event_name IS NOT NULL
GROUP BY event_name, movie_id, title
QUALIFY place <= 5
