-- uses: responses
-- Every walk along the links of an awards request: the pages seen so far, and the reason if it stops there.
WITH RECURSIVE pages AS (
    SELECT seq, request_key, page, doc ->> 'next' AS link,
        try_cast(regexp_extract(doc ->> 'next', 'page=([0-9]+)$', 1) AS INT) AS target,
        CASE WHEN json_type(doc -> 'results') = 'ARRAY' THEN json_array_length(doc -> 'results') END AS size,
        page = 0 AND try_cast((doc -> 'count')::VARCHAR AS DOUBLE) IS NOT DISTINCT FROM 0 AS has_none
    FROM responses
    WHERE kind = 'awards'
), walk AS (
    SELECT *, [page] AS seen FROM pages WHERE page = 0
    UNION ALL
    SELECT pages.*, list_append(seen, pages.page)
    FROM walk JOIN pages ON pages.seq = walk.seq AND pages.request_key = walk.request_key AND pages.page = walk.target
    WHERE walk.size IS NOT NULL AND NOT walk.has_none AND NOT list_contains(seen, pages.page)
)
SELECT *,
    CASE
        WHEN size IS NULL THEN 'failed'
        WHEN has_none OR link IS NULL THEN 'done'
        WHEN list_contains(seen, target) THEN 'loop'
        ELSE 'missing'
    END AS reason
FROM walk
