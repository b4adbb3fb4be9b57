-- uses: label_spellings
WITH usual AS (SELECT column_name, spelling, usual_spelling FROM label_spellings),
clean_movies AS (
    SELECT movies.* REPLACE (usual_spelling AS genre)
    FROM movies LEFT JOIN usual ON column_name = 'genre' AND spelling = genre
),
clean_credits AS (
    SELECT credits.* REPLACE (usual_spelling AS role_name)
    FROM credits LEFT JOIN usual ON column_name = 'role_name' AND spelling = role_name
),
respelt AS (
    SELECT award_id, e.usual_spelling AS event_name, award, o.usual_spelling AS outcome,
        min(award_id) OVER (PARTITION BY e.usual_spelling, award, o.usual_spelling) AS kept_id
    FROM awards
    LEFT JOIN usual e ON e.column_name = 'event_name' AND e.spelling = event_name
    LEFT JOIN usual o ON o.column_name = 'outcome' AND o.spelling = outcome
),
clean_awards AS (SELECT DISTINCT kept_id AS award_id, event_name, award, outcome FROM respelt),
clean_links AS (
    SELECT DISTINCT movie_id, coalesce(kept_id, award_id) AS award_id FROM movie_awards LEFT JOIN respelt USING (award_id)
),
stored AS (
    SELECT 'movies' AS table_name, to_json(r) AS content FROM movies r
    UNION ALL SELECT 'credits', to_json(r) FROM credits r
    UNION ALL SELECT 'awards', to_json(r) FROM awards r
    UNION ALL SELECT 'movie_awards', to_json(r) FROM movie_awards r
),
written AS (
    SELECT 'movies' AS table_name, to_json(r) AS content FROM clean_movies r
    UNION ALL SELECT 'credits', to_json(r) FROM clean_credits r
    UNION ALL SELECT 'awards', to_json(r) FROM clean_awards r
    UNION ALL SELECT 'movie_awards', to_json(r) FROM clean_links r
)
SELECT name AS table_name,
    (SELECT count(*) FROM stored WHERE table_name = name) AS stored_rows,
    (SELECT count(*) FROM written WHERE table_name = name) AS total_rows,
    (SELECT count(*) FROM written ANTI JOIN stored USING (table_name, content) WHERE table_name = name) AS changed_rows
FROM (VALUES ('movies'), ('credits'), ('awards'), ('movie_awards')) tables(name)
