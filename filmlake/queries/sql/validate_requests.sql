SELECT DISTINCT request_id, question,
    coalesce(CASE question
        WHEN 'genre' THEN first_input IN ('Adventure', 'Family', 'Fantasy', 'Crime', 'Drama', 'Comedy', 'Thriller')
        WHEN 'event' THEN first_input
            IN ('Golden Globes, USA', 'BAFTA Awards', 'Academy Awards, USA', 'Kids'' Choice Awards, USA')
        WHEN 'keyword' THEN regexp_full_match(first_input, '[\p{L}\p{N}_-]+')
        WHEN 'age' THEN regexp_full_match(trim(first_input, ' '), '[0-9]+(\.[0-9]+)?')
            AND regexp_full_match(trim(second_input, ' '), '[0-9]+(\.[0-9]+)?')
            AND try_cast(first_input AS DOUBLE) BETWEEN 1 AND 120
            AND try_cast(second_input AS DOUBLE) BETWEEN 1 AND 120
    END, false) AS is_valid
FROM user_requests
