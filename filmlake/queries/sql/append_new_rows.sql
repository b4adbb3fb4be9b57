SELECT person_id FROM people
UNION SELECT request_key FROM api_responses WHERE kind = 'person' AND length(request_key) <= 255
