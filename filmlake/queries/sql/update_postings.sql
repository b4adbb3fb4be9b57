-- uses: merged_descriptions, text_terms
SELECT term, count(*) FILTER (NOT is_new) AS stored_movies, count(*) FILTER (is_new) AS added_movies
FROM merged_descriptions JOIN text_terms ON text = description
GROUP BY term
