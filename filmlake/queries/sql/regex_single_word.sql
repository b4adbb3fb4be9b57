SELECT keyword, coalesce(regexp_full_match(keyword, '[\p{L}\p{N}_-]+'), false) AS is_single_word
FROM (SELECT keyword FROM search_keywords UNION SELECT first_input FROM user_requests WHERE question = 'keyword')
