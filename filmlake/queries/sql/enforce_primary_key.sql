-- uses: scan_cast
SELECT seq, page, pos, movie_id, person_id, role_name,
    if(row_number() OVER (PARTITION BY person_id, movie_id ORDER BY seq, page, pos) > 1, 'duplicate_key', NULL)
        AS reason
FROM scan_cast
