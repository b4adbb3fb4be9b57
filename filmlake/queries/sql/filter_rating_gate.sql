-- uses: scan_movie_details
SELECT seq, page, movie_id, rating FROM scan_movie_details WHERE rating > 6
