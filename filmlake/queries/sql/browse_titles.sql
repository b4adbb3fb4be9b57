-- uses: movie_facts
SELECT movie_id, title, row_number() OVER (ORDER BY title_key NULLS FIRST, movie_id) AS place,
    (place - 1) // 10 AS page_number
FROM movie_facts
