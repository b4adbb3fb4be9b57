-- uses: text_terms
WITH weighted AS (
    SELECT movie_id, term,
        occurrences * log10((SELECT count(*) FROM descriptions) / count(*) OVER (PARTITION BY term)) ^ 2 AS weight
    FROM descriptions JOIN text_terms ON text = description
)
SELECT keyword_pos,
    (row_number() OVER (PARTITION BY keyword_pos ORDER BY round(sum(weight), 9) DESC, movie_id))::INT AS place,
    movie_id, sum(weight) AS score
FROM search_keywords JOIN text_terms ON text = keyword JOIN weighted USING (term)
GROUP BY keyword_pos, movie_id
QUALIFY place <= 10
