-- uses: scan_cast
SELECT * EXCLUDE (cast_size),
    CASE
        WHEN person_id IS NULL THEN 'null_key'
        WHEN greatest(length(person_id), length(movie_id), length(role_name)) > 255 THEN 'too_long'
    END AS reason
FROM scan_cast
