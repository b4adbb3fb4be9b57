-- uses: responses
SELECT seq, page, kind, request_key,
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN coalesce(json_type(doc -> 'results'), 'NULL') = 'NULL' THEN 'no_results'
        WHEN (doc -> 'results')::VARCHAR IN ('[]', '{}') THEN 'empty'
        WHEN kind = 'cast' AND (doc -> '$.results.roles')::VARCHAR = '[]' THEN 'empty'
        WHEN kind = 'awards' AND try_cast((doc -> 'count')::VARCHAR AS DOUBLE) = 0 THEN 'empty'
        WHEN kind IN ('year', 'awards') AND json_type(doc -> 'results') = 'ARRAY' THEN 'ok'
        WHEN kind = 'cast' AND json_type(doc -> '$.results.roles') = 'ARRAY' THEN 'ok'
        WHEN kind NOT IN ('year', 'awards', 'cast') AND json_type(doc -> 'results') = 'OBJECT' THEN 'ok'
        ELSE 'wrong_shape'
    END AS status
FROM responses
