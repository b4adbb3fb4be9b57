SELECT movie_id, award_id,
    CASE
        WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'no_movie'
        WHEN award_id NOT IN (SELECT award_id FROM awards) THEN 'no_award'
    END AS reason
FROM movie_awards
