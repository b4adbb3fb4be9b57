SELECT column_name, spelling, count(*) AS exact_rows, (sum(count(*)) OVER alike)::BIGINT AS alike_rows,
    first(spelling) OVER (alike ORDER BY count(*) DESC, spelling) AS usual_spelling
FROM (
    SELECT 'genre' AS column_name, genre AS spelling FROM movies
    UNION ALL SELECT 'event_name', event_name FROM awards
    UNION ALL SELECT 'outcome', outcome FROM awards
    UNION ALL SELECT 'role_name', role_name FROM credits
)
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
WINDOW alike AS (PARTITION BY column_name, regexp_extract(icu_sort_key(spelling, 'en'), '^((?:..)*?)01', 1))
