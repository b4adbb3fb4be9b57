-- uses: scan_cast, first_credits, load_movies, load_people
SELECT seq, page, pos, role.movie_id, role.person_id,
    CASE
        WHEN role.person_id IS NULL THEN 'null_key'
        WHEN greatest(length(role.person_id), length(role.movie_id), length(role.role_name)) > 255 THEN 'too_long'
        WHEN role.movie_id NOT IN (SELECT movie_id FROM load_movies) THEN 'no_movie'
        WHEN role.person_id NOT IN (SELECT person_id FROM load_people) THEN 'no_person'
        WHEN first_credits.movie_id IS NULL THEN 'duplicate_key'
    END AS reason
FROM scan_cast role LEFT JOIN first_credits USING (seq, page, pos)
WHERE pos < 8 AND role.role_name IS DISTINCT FROM 'Writer' AND reason IS NOT NULL
