-- uses: scan_people
-- Each person's first usable response whose id and name fit.
SELECT person_id, full_name, birth_date
FROM scan_people
WHERE greatest(length(person_id), length(full_name)) <= 255
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY first_seq, first_page) = 1
