-- uses: keyword_terms, build_postings
SELECT DISTINCT keyword_pos, keyword, movie_id FROM keyword_terms JOIN build_postings USING (term)
