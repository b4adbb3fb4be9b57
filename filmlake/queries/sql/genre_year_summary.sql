-- uses: movie_facts
SELECT ['genre_year', 'genre', 'year', 'total'][grouping(genre, release_year) + 1] AS grain, genre, release_year,
    count(*) AS movie_count, avg(rating) AS mean_rating, avg(movie_length) AS mean_length, sum(wins)::BIGINT AS wins
FROM movie_facts
GROUP BY CUBE (genre, release_year)
HAVING count(*) > 0
