-- uses: scan_movie_details
SELECT seq, page, movie_id, genres[1] AS genre FROM scan_movie_details
