-- uses: judged_movies
SELECT seq, page, movie_id, coalesce(judged.reason, 'duplicate_key') AS reason
FROM judged_movies judged
QUALIFY judged.reason IS NOT NULL OR row_number() OVER (PARTITION BY movie_id, judged.reason ORDER BY seq, page) > 1
