-- uses: award_records
SELECT row_number() OVER (ORDER BY min(arrival)) - 1 AS award_id, event_name, award, outcome, fits
FROM award_records
GROUP BY event_name, award, outcome, fits
