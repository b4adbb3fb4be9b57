-- uses: scan_movie_details
-- Every term of every text that is searched or searched for, with its number of occurrences.
SELECT text, term, count(*) AS occurrences
FROM (
    SELECT text, unnest(regexp_extract_all(
        replace(translate(lower(text), 'áàâäçéèêëíìîïñóòôöúùûü', 'aaaaceeeeiiiinoooouuuu'), 'ß', 'ss'),
        '[\p{L}\p{N}_]+'
    )) AS term
    FROM (
        SELECT description AS text FROM descriptions
        UNION SELECT description FROM scan_movie_details
        UNION SELECT keyword FROM search_keywords
        UNION SELECT first_input FROM user_requests
    )
)
WHERE length(term) BETWEEN 3 AND 84 AND NOT list_contains(
    string_split('about are com for from how that the this und was what when where who will with www', ' '), term
)
GROUP BY ALL
