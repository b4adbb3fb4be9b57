-- uses: numbered_awards
SELECT *, false AS is_new FROM awards
UNION ALL
SELECT row_number() OVER (ORDER BY award_id) + (
        SELECT coalesce(max(award_id), -1) FROM (SELECT award_id FROM awards UNION SELECT award_id FROM movie_awards)
    ),
    event_name, award, outcome, true
FROM numbered_awards n ANTI JOIN awards a
    ON n.award = a.award AND n.event_name IS NOT DISTINCT FROM a.event_name AND n.outcome IS NOT DISTINCT FROM a.outcome
WHERE fits
