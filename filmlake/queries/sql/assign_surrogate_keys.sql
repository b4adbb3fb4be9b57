-- uses: scan_awards
SELECT row_number() OVER (ORDER BY min([seq, page, pos])) - 1 AS category_id, event_name, award
FROM scan_awards
GROUP BY event_name, award
