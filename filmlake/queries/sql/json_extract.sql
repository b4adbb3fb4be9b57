-- uses: responses
SELECT seq, page, request_key AS movie_id, doc ->> '$.results.imdb_id' AS claimed_id FROM responses WHERE kind = 'movie'
