SELECT DISTINCT kind, request_key,
    CASE
        WHEN kind = 'year' THEN '/movie/byYear/' || request_key || '/'
        WHEN kind = 'movie' THEN '/movie/id/' || request_key || '/'
        WHEN kind IN ('cast', 'awards') THEN '/movie/id/' || request_key || '/' || kind || '/'
        WHEN kind = 'person' THEN '/actor/id/' || request_key || '/'
    END AS request_path
FROM api_responses
