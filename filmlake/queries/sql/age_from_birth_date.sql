-- uses: scan_people
SELECT DISTINCT person_id, birth_date,
    CASE WHEN regexp_full_match(left(birth_date, 4), '[0-9]{2,4}') THEN 2022 - left(birth_date, 4)::INT END AS age
FROM scan_people
