-- uses: movie_facts
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY title_key NULLS FIRST, movie_id) AS place,
    (place - 1) // 10 AS page_number, movie_id, title, wins
FROM movie_facts
WHERE genre IS NOT NULL AND rating >= 7 AND wins >= 3
