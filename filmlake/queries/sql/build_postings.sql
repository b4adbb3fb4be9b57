-- uses: text_terms
SELECT term, movie_id FROM descriptions JOIN text_terms ON text = description
