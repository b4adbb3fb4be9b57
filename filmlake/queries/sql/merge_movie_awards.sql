-- uses: award_records, merge_awards
SELECT movie_id, award_id, bool_and(is_new) AS is_new
FROM (
    SELECT movie_id, award_id, false AS is_new FROM movie_awards
    UNION ALL
    SELECT movie_id, min(award_id), true
    FROM award_records r JOIN merge_awards a ON r.award = a.award
        AND r.event_name IS NOT DISTINCT FROM a.event_name AND r.outcome IS NOT DISTINCT FROM a.outcome
    WHERE fits AND length(movie_id) <= 255
    GROUP BY arrival, movie_id
)
GROUP BY ALL
