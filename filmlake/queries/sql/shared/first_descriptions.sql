-- uses: scan_movie_details
-- Each movie's first well-rated response whose description fits.
SELECT movie_id, description
FROM scan_movie_details
WHERE rating > 6 AND coalesce(strlen(description), 0) <= 65535
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq, page) = 1
