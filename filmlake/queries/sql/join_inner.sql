SELECT award_id, movie_id, event_name, award, outcome FROM movie_awards JOIN awards USING (award_id)
