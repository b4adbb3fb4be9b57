-- uses: scan_awards
-- The named records that are no mock prize, with their rank in the crawl.
SELECT movie_id, event_name, award, outcome,
    greatest(length(event_name), length(award), length(outcome)) <= 255 AS fits,
    row_number() OVER (ORDER BY seq, page, pos) AS arrival
FROM scan_awards
WHERE award IS NOT NULL AND NOT is_blocked
