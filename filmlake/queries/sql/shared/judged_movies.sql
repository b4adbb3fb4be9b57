-- uses: responses, scan_movie_details
-- Every movie response, with the reason why it is not acceptable.
SELECT seq, page, request_key AS movie_id, title, genres[1] AS genre, release_year, movie_length, rating,
    CASE
        WHEN details.movie_id IS NULL THEN 'bad_body'
        WHEN rating IS NULL THEN 'no_rating'
        WHEN rating <= 6 THEN 'low_rating'
        WHEN coalesce(len(genres), 0) = 0 THEN 'no_genre'
        WHEN greatest(length(request_key), length(title), length(genres[1])) > 255 THEN 'too_long'
    END AS reason
FROM responses LEFT JOIN scan_movie_details details USING (seq, page)
WHERE kind = 'movie'
