-- uses: responses, scan_year_listing
SELECT listing_year, pos, movie_id, row_number() OVER (ORDER BY listing_year, pos) - 1 AS list_order
FROM (
    SELECT listing_year, pos, movie_id
    FROM scan_year_listing JOIN responses USING (seq, page)
    WHERE page = 0 AND listing_year BETWEEN 2010 AND 2021 AND length(request_key) = 4
    QUALIFY seq = min(seq) OVER (PARTITION BY listing_year)
)
WHERE pos < 50 AND movie_id IS NOT NULL
