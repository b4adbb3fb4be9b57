-- uses: responses, scan_year_listing
SELECT kind, request_key,
    '/movie/id/' || request_key || CASE kind WHEN 'movie' THEN '/' ELSE '/' || kind || '/' END AS request_path,
    seq IS NOT NULL AS found, body
FROM (
    SELECT DISTINCT unnest(['movie', 'cast', 'awards']) AS kind, movie_id AS request_key
    FROM scan_year_listing
    WHERE movie_id IS NOT NULL
)
LEFT JOIN (SELECT * FROM responses WHERE page = 0) USING (kind, request_key)
QUALIFY row_number() OVER (PARTITION BY kind, request_key ORDER BY seq) = 1
