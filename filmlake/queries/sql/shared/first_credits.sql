-- uses: scan_cast
-- Each person's first acceptable role in each movie, whether or not the two are known.
SELECT seq, page, pos, person_id, movie_id, role_name
FROM scan_cast
WHERE pos < 8 AND role_name IS DISTINCT FROM 'Writer' AND person_id IS NOT NULL
    AND greatest(length(person_id), length(movie_id), length(role_name)) <= 255
QUALIFY row_number() OVER (PARTITION BY person_id, movie_id ORDER BY seq, page, pos) = 1
