-- uses: scan_cast
SELECT seq, page, pos, movie_id, person_id
FROM scan_cast
WHERE pos < 8 AND person_id IS NOT NULL AND coalesce(role_name NOT IN ('Writer', 'Director'), true)
