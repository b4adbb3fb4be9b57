-- uses: scan_awards
SELECT award, count(*) AS records, is_blocked FROM scan_awards GROUP BY ALL
