-- uses: scan_year_listing
SELECT *, (row_number() OVER (PARTITION BY listing_year ORDER BY seq, page, pos))::INT AS place
FROM scan_year_listing
QUALIFY place <= 50
