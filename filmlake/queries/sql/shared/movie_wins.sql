SELECT movie_id, count(*) AS wins
FROM movie_awards JOIN awards USING (award_id)
WHERE outcome = 'Winner'
GROUP BY movie_id
