-- uses: top_genres, winning_movies_in_genre, avg_length_by_genre, rank_directors, winning_actors_by_age
-- uses: winning_movies_at_event, search_descriptions
SELECT 'search_descriptions' AS question, row_number() OVER (ORDER BY keyword_pos, found.place) AS place,
    title AS answer
FROM search_descriptions found
UNION ALL SELECT 'top_genres', place, genre FROM top_genres
UNION ALL SELECT 'winning_movies_in_genre', place, title FROM winning_movies_in_genre
UNION ALL SELECT 'avg_length_by_genre', place, genre FROM avg_length_by_genre
UNION ALL SELECT 'rank_directors', place, full_name FROM rank_directors
UNION ALL SELECT 'winning_actors_by_age', place, full_name FROM winning_actors_by_age
UNION ALL SELECT 'winning_movies_at_event', place, movie_name FROM winning_movies_at_event
