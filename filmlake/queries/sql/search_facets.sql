-- uses: search_descriptions, movie_facts
SELECT keyword_pos, genre, count(*) AS matching_movies, avg(rating) AS mean_rating,
    count(*) FILTER (wins > 0) AS winning_movies
FROM search_descriptions JOIN movie_facts USING (movie_id)
GROUP BY ALL
