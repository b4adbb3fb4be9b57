-- uses: fetch_payloads, load_people, classify_responses
SELECT kind, request_key, count(DISTINCT seq) AS attempts, max(seq) AS last_seq
FROM (SELECT kind, request_key FROM fetch_payloads UNION SELECT 'person', person_id FROM load_people)
LEFT JOIN (SELECT * FROM classify_responses WHERE page = 0) USING (kind, request_key)
GROUP BY ALL
HAVING count(*) FILTER (status = 'ok' OR (status = 'empty' AND kind IN ('cast', 'awards'))) = 0
