-- uses: award_records, scan_year_listing
SELECT DISTINCT movie_id, dense_rank() OVER (ORDER BY first_seen) - 1 AS award_id,
    if(fits, event_name, NULL) AS event_name, if(fits, award, NULL) AS award, if(fits, outcome, NULL) AS outcome
FROM (
    SELECT *, min(list_append(turn, arrival)) OVER (PARTITION BY event_name, award, outcome) AS first_seen
    FROM award_records JOIN (
        SELECT movie_id, min([listing_year, page, seq, pos]) AS turn
        FROM scan_year_listing WHERE listing_year BETWEEN 2010 AND 2021 GROUP BY movie_id
    ) USING (movie_id)
)
QUALIFY length(movie_id) <= 255
