-- uses: scan_movie_details, build_postings
SELECT table_name, count(movie_id) AS stored_rows, count(retired_id) AS removed_rows,
    count(movie_id) - count(retired_id) AS total_rows
FROM (
    SELECT 'movies' AS table_name, movie_id FROM movies
    UNION ALL SELECT 'descriptions', movie_id FROM descriptions
    UNION ALL SELECT 'credits', movie_id FROM credits
    UNION ALL SELECT 'postings', movie_id FROM build_postings
    UNION ALL SELECT unnest(['movies', 'descriptions', 'credits', 'postings']), NULL
) stored
LEFT JOIN (
    SELECT movie_id AS retired_id FROM scan_movie_details SEMI JOIN movies USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC, page DESC) = 1 AND rating <= 6
) retired ON movie_id = retired_id
GROUP BY table_name
