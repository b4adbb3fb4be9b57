-- uses: search_from_index, movie_facts
SELECT keyword_pos, keyword,
    row_number() OVER (PARTITION BY keyword_pos ORDER BY title_key NULLS FIRST, movie_id) AS place,
    movie_id, title, description
FROM search_from_index
JOIN movie_facts USING (movie_id)
JOIN descriptions USING (movie_id)
