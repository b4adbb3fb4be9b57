-- uses: responses
SELECT seq, page, pos, movie_id, entry ->> 'event_name' AS event_name, entry ->> 'award' AS award,
    entry ->> 'type' AS outcome, coalesce(contains(lower(entry ->> 'award'), 'worst'), false) AS is_blocked
FROM (
    SELECT seq, page, request_key AS movie_id, unnest(doc -> '$.results[*]') AS entry,
        (generate_subscripts(doc -> '$.results[*]', 1) - 1)::INT AS pos
    FROM responses
    WHERE kind = 'awards' AND try_cast((doc -> 'count')::VARCHAR AS DOUBLE) IS DISTINCT FROM 0
)
