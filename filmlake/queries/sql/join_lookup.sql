-- uses: load_people, scan_people
SELECT person_id, first_seq IS NOT NULL AS found, full_name
FROM load_people LEFT JOIN scan_people USING (person_id)
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY coalesce(length(full_name) > 255, false), first_seq, first_page
) = 1
