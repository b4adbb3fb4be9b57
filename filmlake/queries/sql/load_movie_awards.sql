-- uses: award_records, numbered_awards
SELECT DISTINCT movie_id, award_id
FROM award_records r JOIN numbered_awards a
    ON r.award = a.award AND r.event_name IS NOT DISTINCT FROM a.event_name AND r.outcome IS NOT DISTINCT FROM a.outcome
WHERE length(movie_id) <= 255
