-- uses: responses
SELECT seq, page, request_key AS movie_id, movie ->> 'title' AS title,
    CASE WHEN json_type(movie -> 'gen') = 'ARRAY'
        THEN [json_extract_string(entry, 'genre') FOR entry IN json_extract(movie, '$.gen[*]')]
    END AS genres,
    CASE WHEN regexp_full_match((movie -> 'year')::VARCHAR, '-?[0-9]+|"[0-9]+"')
        THEN try_cast(movie ->> 'year' AS INT)
    END AS release_year,
    CASE WHEN regexp_full_match((movie -> 'movie_length')::VARCHAR, '-?[0-9]+|"[0-9]+"')
        THEN try_cast(movie ->> 'movie_length' AS INT)
    END AS movie_length,
    CASE WHEN json_type(movie -> 'rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (movie ->> 'rating')::DOUBLE
    END AS rating,
    movie ->> 'description' AS description
FROM (SELECT *, doc -> 'results' AS movie FROM responses WHERE kind = 'movie')
WHERE len(json_keys(movie)) > 0
