-- uses: responses
SELECT seq, page, request_key AS movie_id, json_array_length(doc, '$.results.roles')::INT AS cast_size,
    least(cast_size, 8) AS billed
FROM responses
WHERE kind = 'cast' AND json_type(doc, '$.results.roles') = 'ARRAY'
