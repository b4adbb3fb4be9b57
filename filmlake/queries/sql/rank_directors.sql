-- uses: director_leaderboard
SELECT (row_number() OVER lowest_first)::INT AS place, director_id, full_name, mean_rating
FROM director_leaderboard
WINDOW lowest_first AS (ORDER BY mean_rating NULLS FIRST, director_id)
QUALIFY row_number() OVER lowest_first <= 5
