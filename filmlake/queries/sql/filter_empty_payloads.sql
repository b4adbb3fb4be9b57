-- uses: scan_cast, scan_awards
SELECT seq, page, 'cast' AS kind, movie_id AS request_key FROM scan_cast
UNION
SELECT seq, page, 'awards', movie_id FROM scan_awards
