-- uses: scan_awards
SELECT * EXCLUDE (is_blocked) FROM scan_awards WHERE NOT is_blocked
