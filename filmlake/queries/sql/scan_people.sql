-- uses: responses
SELECT request_key AS person_id, doc ->> '$.results.name' AS full_name, doc ->> '$.results.birth_date' AS birth_date,
    count(*) AS responses, min(seq) AS first_seq, first(page ORDER BY seq, page) AS first_page
FROM responses
WHERE kind = 'person' AND len(json_keys(doc -> 'results')) > 0
GROUP BY ALL
