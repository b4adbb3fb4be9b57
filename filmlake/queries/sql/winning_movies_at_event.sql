-- uses: winning_movies_per_event
SELECT place, movie_id, movie_name, wins FROM winning_movies_per_event WHERE event_name = 'BAFTA Awards'
