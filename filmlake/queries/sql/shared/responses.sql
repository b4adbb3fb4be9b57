-- Each response once, with its body as doc if that is one JSON object.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
FROM (SELECT DISTINCT seq, page, kind, request_key, fetched_at, body FROM api_responses)
