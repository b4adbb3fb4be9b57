-- uses: responses
SELECT seq, page, (generate_subscripts(roles, 1) - 1)::INT AS pos, request_key AS movie_id,
    unnest(roles) ->> '$.actor.imdb_id' AS person_id,
    unnest(roles) ->> 'role' AS role_name,
    len(roles)::INT AS cast_size
FROM (SELECT *, doc -> '$.results.roles[*]' AS roles FROM responses WHERE kind = 'cast')
