-- uses: movie_facts
SELECT release_year, movie_id, title,
    row_number() OVER (PARTITION BY release_year ORDER BY title_key NULLS FIRST, movie_id) AS place
FROM movie_facts
