-- uses: scan_movie_details
WITH taken AS (
    SELECT movie_id, list_distinct(genres) AS genres
    FROM scan_movie_details
    WHERE len(list_distinct(genres)) > 0
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq, page) = 1
), members AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS movies FROM (SELECT movie_id, unnest(genres) AS genre FROM taken)
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
    count(*) * (SELECT count(*) FROM taken) / (a.movies * b.movies) AS lift
FROM members a JOIN members b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.movies, b.movies
