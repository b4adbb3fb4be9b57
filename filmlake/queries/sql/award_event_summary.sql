WITH links AS (
    SELECT event_name, movie_id, rating, count(movie_id) AS links, count(movie_id) FILTER (outcome = 'Winner') AS wins
    FROM awards LEFT JOIN (SELECT * FROM movie_awards JOIN movies USING (movie_id)) USING (award_id)
    GROUP BY ALL
)
SELECT event_name, sum(l.links)::BIGINT AS links, sum(l.wins)::BIGINT AS wins,
    sum(l.wins) / nullif(sum(l.links), 0) AS win_rate, count(movie_id) AS movie_count,
    count(*) FILTER (l.wins > 0) AS winning_movies, avg(rating) FILTER (l.wins > 0) AS winner_rating
FROM links l
GROUP BY event_name
