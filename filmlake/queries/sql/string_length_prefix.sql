-- uses: scan_people
SELECT DISTINCT birth_date, length(birth_date)::INT AS characters,
    CASE WHEN length(birth_date) >= 2 THEN left(birth_date, 4) END AS year_text
FROM scan_people
