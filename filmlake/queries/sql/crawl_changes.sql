-- uses: scan_movie_details
SELECT movie_id,
    [name FOR name IN [
        if(stored.title IS DISTINCT FROM crawled.title, 'title', NULL),
        if(stored.genre IS DISTINCT FROM crawled.genres[1], 'genre', NULL),
        if(stored.release_year IS DISTINCT FROM crawled.release_year, 'release_year', NULL),
        if(stored.movie_length IS DISTINCT FROM crawled.movie_length, 'movie_length', NULL),
        if(stored.rating IS DISTINCT FROM crawled.rating, 'rating', NULL)
    ] IF name IS NOT NULL] AS changed_columns,
    stored.rating AS stored_rating, crawled.rating AS crawled_rating,
    coalesce(crawled.rating <= 6, false) AS below_gate
FROM movies stored JOIN (
    SELECT * FROM scan_movie_details
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC, page DESC) = 1
) crawled USING (movie_id)
WHERE len(changed_columns) > 0
