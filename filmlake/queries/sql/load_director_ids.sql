-- uses: scan_cast
SELECT seq, page, director.pos, director.movie_id, lead.person_id, director.person_id AS matched_person_id
FROM scan_cast director JOIN scan_cast lead USING (seq, page)
WHERE director.pos < 3 AND director.role_name = 'Director' AND lead.pos = 0
