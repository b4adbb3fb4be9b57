-- uses: text_terms
SELECT keyword_pos, keyword, term
FROM search_keywords JOIN text_terms ON text = keyword
WHERE regexp_full_match(keyword, '[\p{L}\p{N}_-]+')
