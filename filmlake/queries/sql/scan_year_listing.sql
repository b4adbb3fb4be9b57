-- uses: responses
SELECT seq, page, (generate_subscripts(entries, 1) - 1)::INT AS pos,
    CASE WHEN regexp_full_match(request_key, '[0-9]+') THEN try_cast(request_key AS INT) END AS listing_year,
    unnest(entries) ->> 'imdb_id' AS movie_id
FROM (SELECT *, doc -> '$.results[*]' AS entries FROM responses WHERE kind = 'year')
